-- Where a purchase on each passing step would be sold.
SELECT e.symbol, e.trade_date, e.bar_idx, e.fill_price AS entry_price, x.bar_idx AS exit_idx,
       coalesce(x.fill_time, e.trade_date + INTERVAL 16 HOUR) AS exit_time,
       coalesce(x.fill_price, e.daily_close) AS exit_price,
       CASE WHEN x.bar_idx IS NULL THEN 'eod'
            WHEN x.fill_price < e.fill_price THEN 'stop'
            ELSE 'target' END AS exit_reason
FROM (SELECT * FROM gated_orders WHERE reason = 'pass') e
LEFT JOIN signal_gates x
       ON x.symbol = e.symbol AND x.trade_date = e.trade_date AND x.bar_idx > e.bar_idx
      AND x.fill_price > 0
      AND ((x.fill_price - e.fill_price) / e.fill_price <= -0.022
           OR (x.fill_price - e.fill_price) / e.fill_price >= 0.10)
QUALIFY row_number() OVER (PARTITION BY e.symbol, e.trade_date, e.bar_idx ORDER BY x.bar_idx) = 1
