-- Each run's daily exposure and worst open profit, from a mark of every trade in every minute.
WITH open_minutes AS (
    SELECT *, unnest(range(date_trunc('minute', entry_time), exit_time, INTERVAL 1 MINUTE)) AS ts
    FROM archived_trades
    WHERE entry_price > 0
), quotes AS (
    SELECT symbol, ts, last(open ORDER BY row_id) AS open FROM bars_ingest GROUP BY ALL
), totals AS (
    SELECT run_id, ts, sum(abs(shares) * if(open > 0, open, entry_price)) AS exposure,
           sum(shares * (if(open > 0, open, entry_price) - entry_price)) AS unrealized
    FROM open_minutes
    LEFT JOIN quotes USING (symbol, ts)
    WHERE ts >= entry_time
    GROUP BY ALL
)
SELECT run_id, ts::DATE AS mark_date, count(*)::INT AS minutes, max(exposure) AS peak_exposure,
       avg(exposure) AS mean_exposure, min(unrealized) AS worst_unrealized
FROM totals
GROUP BY ALL
