-- Each close's distance from its 15-bar mean, in population standard deviations.
WITH rolled AS (
    SELECT *, if(count(close) OVER w = 15, avg(close) OVER w, NULL) AS roll_mean,
           if(count(close) OVER w = 15 AND min(close) OVER w < max(close) OVER w,
              stddev_pop(close) OVER w, NULL) AS usable
    FROM bars_ingest
    WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY bar_idx ROWS 14 PRECEDING)
)
SELECT symbol, trade_date, bar_idx, roll_mean,
       greatest(0.0001, coalesce(
           last_value(usable IGNORE NULLS) OVER (day ROWS UNBOUNDED PRECEDING),
           first_value(usable IGNORE NULLS)
               OVER (day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
           0.0001)) AS roll_std,
       if(abs(close - roll_mean) < 1e-9, 0, (close - roll_mean) / roll_std) AS z
FROM rolled
WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY bar_idx)
