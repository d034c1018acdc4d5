-- Each session's first upward spike, sold short and bought back.
WITH entries AS (
    SELECT symbol, trade_date, bar_idx AS entry_idx, fill_time AS entry_time,
           fill_price AS entry_price, shares
    FROM gated_orders
    WHERE fill_price > 0 AND z > 0.65 + 1e-9 AND has_volume AND shares > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx) = 1
), exits AS (
    SELECT symbol, trade_date, fill_time, fill_price,
           (entry_price - fill_price) / entry_price AS gain
    FROM entries
    JOIN signal_gates USING (symbol, trade_date)
    WHERE bar_idx > entry_idx AND fill_price > 0 AND (gain <= -0.022 OR gain >= 0.10)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx) = 1
), quotes AS (
    SELECT symbol, trade_date, arg_max(close, bar_idx) AS quote
    FROM entries
    JOIN bars_ingest USING (symbol, trade_date)
    WHERE bar_idx > entry_idx AND close > 0
    GROUP BY ALL
)
SELECT symbol, trade_date, entry_time, entry_price, shares,
       coalesce(fill_time, trade_date + INTERVAL 16 HOUR) AS exit_time,
       coalesce(fill_price, quote, entry_price) AS exit_price,
       CASE WHEN gain < 0 THEN 'stop' WHEN gain > 0 THEN 'target' ELSE 'eod' END AS exit_reason,
       (entry_price - exit_price) * shares AS pnl,
       shares * (entry_price * 0.9993 - exit_price * 1.0007) AS pnl_net
FROM entries
LEFT JOIN exits USING (symbol, trade_date)
LEFT JOIN quotes USING (symbol, trade_date)
