-- The bars after every corrected time has been replaced by its latest delivery.
WITH fixes AS (
    SELECT symbol, trade_date, ts, open, high, low, close, volume
    FROM stream_bar_corrections
    JOIN universe USING (symbol)
    JOIN weekdays ON trade_date = ts::DATE
), merged AS (
    SELECT symbol, trade_date, ts, open, high, low, close, volume, 'kept' AS origin, bar_idx
    FROM bars_ingest ANTI JOIN fixes USING (symbol, trade_date, ts)
    UNION ALL
    SELECT *, 'updated', 0 FROM fixes SEMI JOIN bars_ingest USING (symbol, trade_date, ts)
    UNION ALL
    SELECT *, 'inserted', 0 FROM fixes ANTI JOIN bars_ingest USING (symbol, trade_date, ts)
)
SELECT symbol, trade_date,
       (row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ts, merged.bar_idx) - 1)::INT
           AS bar_idx,
       ts, open, high, low, close, volume, origin
FROM merged
