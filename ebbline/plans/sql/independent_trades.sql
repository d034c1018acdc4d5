-- Each session's first passing step that gets shares, with its exit.
SELECT symbol, trade_date, bar_idx AS entry_idx, fill_time AS entry_time, entry_price,
       z AS z_score, shares, exit_idx, exit_time, exit_price, exit_reason,
       (exit_price - entry_price) * shares AS pnl,
       (exit_price - entry_price) / entry_price AS pnl_pct,
       shares * (exit_price * 0.9993 - entry_price * 1.0007) AS pnl_net
FROM gated_orders
JOIN candidate_exits USING (symbol, trade_date, bar_idx)
WHERE shares > 0
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx) = 1
