-- Each session's first passing step whose limit order at the close fills in the next bar.
WITH filled AS (
    SELECT o.*, least(fill_price, o.close) AS paid,
           least(floor(1e6 * 0.035 / greatest(atr, paid * volatility, 0.0001)),
                 floor(1e6 * 0.05 / greatest(paid, 1e-6)))::BIGINT AS planned,
           planned - if((planned * paid) % paid > paid / 2, 1, 0) AS bought
    FROM gated_orders o
    JOIN bars_ingest n
      ON n.symbol = o.symbol AND n.trade_date = o.trade_date AND n.bar_idx = o.bar_idx + 1
    WHERE reason = 'pass' AND o.close > 0
      AND (n.open <= o.close OR (n.low > 0 AND n.low < o.close))
), entries AS (
    SELECT symbol, trade_date, bar_idx AS entry_idx, fill_time AS entry_time, paid AS entry_price,
           bought AS shares, daily_close
    FROM filled
    WHERE bought > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx) = 1
), exits AS (
    SELECT symbol, trade_date, fill_time, fill_price,
           (fill_price - entry_price) / entry_price AS gain
    FROM entries
    JOIN signal_gates USING (symbol, trade_date)
    WHERE bar_idx > entry_idx AND fill_price > 0 AND (gain <= -0.022 OR gain >= 0.10)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx) = 1
)
SELECT symbol, trade_date, entry_time, entry_price, shares,
       coalesce(fill_time, trade_date + INTERVAL 16 HOUR) AS exit_time,
       coalesce(fill_price, daily_close) AS exit_price,
       CASE WHEN gain < 0 THEN 'stop' WHEN gain > 0 THEN 'target' ELSE 'eod' END AS exit_reason,
       (exit_price - entry_price) * shares AS pnl,
       shares * (exit_price * 0.9993 - entry_price * 1.0007) AS pnl_net
FROM entries
LEFT JOIN exits USING (symbol, trade_date)
