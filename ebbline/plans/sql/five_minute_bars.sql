-- Five-minute bars from the positive prices of minute bars.
SELECT symbol, trade_date, time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start,
       first(open ORDER BY bar_idx) FILTER (open > 0) AS open,
       max(high) FILTER (high > 0) AS high, min(low) FILTER (low > 0) AS low,
       last(close ORDER BY bar_idx) FILTER (close > 0) AS close,
       sum(volume) AS volume, count(*) AS bars
FROM bars_ingest
GROUP BY ALL
