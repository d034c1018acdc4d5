-- One row per symbol and day with bars.
SELECT symbol, trade_date, count(*) AS bars, last(close ORDER BY bar_idx) AS daily_close,
       median(volume) AS median_volume, sum(volume) AS total_volume
FROM bars_ingest
GROUP BY ALL
