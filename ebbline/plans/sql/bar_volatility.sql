-- True range, its 14-bar mean, and that mean relative to the close.
WITH ranged AS (
    SELECT *, coalesce(lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx), close)
                  AS prior,
           greatest(abs(high - low), abs(high - prior), abs(low - prior)) AS true_range
    FROM bars_ingest
), averaged AS (
    SELECT *, coalesce(avg(true_range) OVER (
                  PARTITION BY symbol, trade_date ORDER BY bar_idx ROWS 13 PRECEDING
              ), 0.0001) AS atr,
           atr / nullif(close, 0) AS ratio
    FROM ranged
)
SELECT symbol, trade_date, bar_idx, true_range, atr,
       greatest(0.0001, abs(coalesce(
           last_value(ratio IGNORE NULLS) OVER (day ROWS UNBOUNDED PRECEDING),
           first_value(ratio IGNORE NULLS)
               OVER (day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
           0.0001))) AS volatility
FROM averaged
WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY bar_idx)
