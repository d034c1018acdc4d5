-- The latest delivered line for each symbol and time.
SELECT symbol, ts, open, high, low, close, volume, drop_id,
       count(*) OVER (PARTITION BY symbol, ts) AS versions
FROM bar_csv_ingest
JOIN bar_drops USING (drop_id)
QUALIFY row_number() OVER (
    PARTITION BY symbol, ts ORDER BY received_at DESC, drop_id DESC, line_no DESC
) = 1
