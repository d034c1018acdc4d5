-- The least-squares line from each z-score to the next, per symbol.
SELECT symbol, count(*) AS pairs, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y) ** 2, NULL) AS r_squared,
       CASE WHEN slope > 0 AND slope < 1 THEN -ln(2) / ln(slope) END AS half_life
FROM (SELECT symbol, z AS x, lead(z) OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx) AS y
      FROM bar_zscores)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY symbol
HAVING count(*) >= 30
