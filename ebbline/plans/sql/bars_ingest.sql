-- The market-hours lines of the chosen files, numbered in time order.
SELECT symbol, trade_date,
       (row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ts, row_id) - 1)::INT
           AS bar_idx,
       ts,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       if(isfinite(volume), volume, NULL) AS volume,
       ms_of_day, row_id
FROM timed_lines
JOIN chosen_files USING (symbol, file_name)
WHERE ts::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'
