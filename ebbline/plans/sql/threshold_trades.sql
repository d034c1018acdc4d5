-- The independent trades under each of five entry thresholds.
WITH entries AS (
    SELECT threshold, symbol, trade_date, bar_idx AS entry_idx, fill_price AS entry_price, shares,
           daily_close
    FROM (SELECT *, unnest([0.65, 1.0, 1.5, 2.0, 2.5])::DOUBLE AS threshold FROM gated_orders)
    WHERE fill_price > 0 AND z <= -threshold + 1e-9 AND has_volume AND trend_up AND shares > 0
    QUALIFY row_number() OVER (PARTITION BY threshold, symbol, trade_date ORDER BY bar_idx) = 1
), exits AS (
    SELECT threshold, symbol, trade_date, arg_min(fill_price, bar_idx) AS early_price
    FROM entries
    JOIN signal_gates USING (symbol, trade_date)
    WHERE bar_idx > entry_idx AND fill_price > 0
      AND ((fill_price - entry_price) / entry_price <= -0.022
           OR (fill_price - entry_price) / entry_price >= 0.10)
    GROUP BY ALL
)
SELECT threshold, symbol, trade_date, coalesce(early_price, daily_close) AS exit_price,
       (exit_price - entry_price) * shares AS pnl,
       shares * (exit_price * 0.9993 - entry_price * 1.0007) AS pnl_net
FROM entries
LEFT JOIN exits USING (threshold, symbol, trade_date)
