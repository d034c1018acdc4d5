-- Each symbol's profit on each entry date of its run, 0 where it has none.
WITH dates AS (
    SELECT DISTINCT run_id, entry_time::DATE AS trade_date FROM archived_trades
), symbols AS (
    SELECT run_id, symbol, min(entry_time::DATE) AS first_date FROM archived_trades GROUP BY ALL
), profits AS (
    SELECT run_id, symbol, entry_time::DATE AS trade_date, sum(pnl) AS pnl
    FROM archived_trades
    GROUP BY ALL
)
SELECT run_id, symbol, trade_date, first_date, coalesce(pnl, 0) AS pnl
FROM dates
JOIN symbols USING (run_id)
LEFT JOIN profits USING (run_id, symbol, trade_date)
