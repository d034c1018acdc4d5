-- The independent trades' results under each pair of stop and target.
WITH levels AS (
    SELECT stop_pct, unnest([0.005, 0.01, 0.02, 0.1])::DOUBLE AS target_pct
    FROM (SELECT unnest([0.005, 0.01, 0.02, 0.022])::DOUBLE AS stop_pct)
), moves AS (
    SELECT *, (fill_price - entry_price) / entry_price AS move,
           bar_idx > entry_idx AND fill_price > 0 AND (move <= -stop_pct OR move >= target_pct)
               AS ends
    FROM (SELECT *, unnest((SELECT list(levels) FROM levels), recursive := true)
          FROM independent_trades)
    JOIN signal_gates USING (symbol, trade_date)
    JOIN daily_bars USING (symbol, trade_date)
), closed AS (
    SELECT stop_pct, target_pct, entry_price, shares, arg_min(move, bar_idx) FILTER (ends) AS move,
           coalesce(arg_min(fill_price, bar_idx) FILTER (ends), daily_close) AS sold_at
    FROM moves
    GROUP BY stop_pct, target_pct, symbol, trade_date, entry_price, shares, daily_close
)
SELECT stop_pct, target_pct, count(*) FILTER (move < 0) AS stops,
       count(*) FILTER (move > 0) AS targets, count(shares) - count(move) AS eods,
       count(*) FILTER (sold_at > entry_price) AS wins,
       coalesce(sum(shares * (sold_at * 0.9993 - entry_price * 1.0007)), 0) AS pnl_net
FROM levels
LEFT JOIN closed USING (stop_pct, target_pct)
GROUP BY stop_pct, target_pct
