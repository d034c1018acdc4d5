-- Each bar's return on carried-forward closes, and its 15-bar mean volume.
WITH carried AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx)
                  AS price
    FROM bars_ingest
)
SELECT symbol, trade_date, bar_idx,
       coalesce(price / nullif(lag(price) OVER day, 0) - 1, 0) AS ret,
       avg(volume) OVER (day ROWS 14 PRECEDING) AS vol15
FROM carried
WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY bar_idx)
