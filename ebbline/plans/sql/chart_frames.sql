-- The close lines and trade markers of each run's first 32 symbols.
WITH charted AS (
    SELECT *, min(entry_time::DATE) OVER run AS first_day,
           max(entry_time::DATE) OVER run AS last_day
    FROM archived_trades
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY symbol) <= 32
), lines AS (
    SELECT DISTINCT run_id, symbol, 'close' AS kind, trade_date::TIMESTAMP AS ts,
                    daily_close AS price, NULL::BIGINT AS trade_id
    FROM charted
    JOIN daily_bars USING (symbol)
    WHERE daily_close > 0 AND trade_date BETWEEN first_day AND last_day
)
SELECT * FROM lines
UNION ALL
SELECT run_id, symbol, 'entry', entry_time, entry_price, trade_id
FROM charted SEMI JOIN lines USING (run_id, symbol) WHERE entry_price > 0
UNION ALL
SELECT run_id, symbol, 'exit', exit_time, exit_price, trade_id
FROM charted SEMI JOIN lines USING (run_id, symbol) WHERE exit_price > 0
