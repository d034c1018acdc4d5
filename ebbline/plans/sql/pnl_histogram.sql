-- Each run's profits in 50 equal bins.
WITH bins AS (
    SELECT run_id, min(pnl) - if(min(pnl) = max(pnl), 0.5, 0) AS lo,
           max(pnl) + if(min(pnl) = max(pnl), 0.5, 0) AS hi, unnest(range(50))::INT AS bin
    FROM archived_trades
    WHERE pnl IS NOT NULL
    GROUP BY run_id
)
SELECT run_id, bin, lo + bin * (hi - lo) / 50 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
       count(pnl) FILTER (least(49, floor((pnl - lo) / (hi - lo) * 50)) = bin) AS trades
FROM bins
JOIN archived_trades USING (run_id)
GROUP BY run_id, bin, lo, hi
