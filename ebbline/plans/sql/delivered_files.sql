-- Every delivered file with its number of lines and the rank of its format.
SELECT symbol, file_name, count(*) AS lines,
       CASE WHEN ends_with(file_name, '.parquet') THEN 1
            WHEN ends_with(file_name, '.parq') THEN 2
            WHEN ends_with(file_name, '.csv') THEN 3
            WHEN ends_with(file_name, '.pkl') THEN 4
            ELSE 5 END AS format_rank
FROM minute_bars
GROUP BY symbol, file_name
