-- The independent trades, also left at the mean or after an hour.
WITH exits AS (
    SELECT symbol, trade_date, fill_time, fill_price,
           CASE WHEN (fill_price - entry_price) / entry_price <= -0.022 THEN 'stop'
                WHEN (fill_price - entry_price) / entry_price >= 0.10 THEN 'target'
                WHEN z >= 0 THEN 'reverted'
                WHEN fill_time >= entry_time + INTERVAL 60 MINUTE THEN 'timeout' END AS met
    FROM independent_trades
    JOIN signal_gates USING (symbol, trade_date)
    WHERE bar_idx > entry_idx AND fill_price > 0 AND met IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx) = 1
)
SELECT e.*, coalesce(fill_time, trade_date + INTERVAL 16 HOUR) AS exit_time,
       coalesce(fill_price, daily_close) AS exit_price, coalesce(met, 'eod') AS exit_reason,
       (exit_price - entry_price) * shares AS pnl,
       shares * (exit_price * 0.9993 - entry_price * 1.0007) AS pnl_net
FROM (SELECT symbol, trade_date, entry_time, entry_price, shares FROM independent_trades) e
JOIN daily_bars USING (symbol, trade_date)
LEFT JOIN exits USING (symbol, trade_date)
