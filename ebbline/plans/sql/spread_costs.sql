-- Each trade's cost at the spread that the bounce between consecutive returns implies.
WITH levels AS (
    SELECT symbol, trade_date, bar_idx, level, abs(level - lag(level) OVER day) AS size,
           list_median([level, coalesce(lag(level) OVER day, lead(level, 2) OVER day, level),
                        coalesce(lead(level) OVER day, lag(level, 2) OVER day, level)]) AS middle
    FROM (SELECT *, ln(close) AS level FROM bars_ingest WHERE close > 0)
    WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY bar_idx)
), without_spikes AS (
    SELECT symbol, trade_date, bar_idx, least(greatest(level, middle - leeway), middle + leeway) AS level
    FROM (SELECT *, 10 * coalesce(median(nullif(size, 0)) OVER (PARTITION BY symbol, trade_date), 0)
                    AS leeway
          FROM levels)
), moves AS (
    SELECT symbol, trade_date, level - lag(level) OVER day AS move,
           lag(level) OVER day - lag(level, 2) OVER day AS earlier
    FROM without_spikes
    WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY bar_idx)
), spreads AS (
    SELECT symbol, trade_date, count(earlier) AS pairs,
           if(pairs > 1, 2 * sqrt(greatest(0, -covar_samp(move, earlier))), NULL) AS spread
    FROM moves
    GROUP BY symbol, trade_date
)
SELECT trade_id, run_id, spread, shares * (entry_price + exit_price) * spread / 2 AS spread_cost,
       shares * (entry_price + exit_price) * 0.0005 AS assumed_cost,
       coalesce(pairs, 0) AS return_pairs
FROM archived_trades t
LEFT JOIN spreads s ON s.symbol = t.symbol AND trade_date = entry_time::DATE
