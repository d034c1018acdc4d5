-- The file that feeds each listed symbol on each weekday.
SELECT symbol, trade_date, file_name
FROM delivered_files
JOIN universe USING (symbol)
JOIN weekdays ON contains(file_name, strftime(trade_date, '%Y%m%d'))
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY format_rank, file_name) = 1
