-- Each session's first look-ahead-free signal that gets shares, with its exit.
WITH entries AS (
    SELECT symbol, trade_date, bar_idx + 1 AS fill_idx, fill_time AS entry_time,
           fill_price AS entry_price, shares
    FROM bar_orders
    SEMI JOIN causal_signals USING (symbol, trade_date, bar_idx)
    WHERE shares > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx) = 1
), held AS (
    SELECT *, (open - entry_price) / entry_price AS move,
           bar_idx > fill_idx AND ts::TIME <= TIME '15:55:00' AND open > 0
               AND (move <= -0.022 OR move >= 0.10) AS ends
    FROM entries
    JOIN bars_ingest USING (symbol, trade_date)
    WHERE bar_idx >= fill_idx
)
SELECT symbol, trade_date, entry_time, entry_price, shares,
       coalesce(arg_min(ts, bar_idx) FILTER (ends), trade_date + INTERVAL 16 HOUR) AS exit_time,
       coalesce(arg_min(open, bar_idx) FILTER (ends), arg_max(close, bar_idx) FILTER (close > 0),
                entry_price) AS exit_price,
       coalesce(arg_min(if(move < 0, 'stop', 'target'), bar_idx) FILTER (ends), 'eod')
           AS exit_reason,
       (exit_price - entry_price) * shares AS pnl,
       shares * (exit_price * 0.9993 - entry_price * 1.0007) AS pnl_net
FROM held
GROUP BY symbol, trade_date, entry_time, entry_price, shares
