-- The symbols that trade more than a million shares on an average day.
SELECT symbol, list_pos, count(total_volume)::INT AS days, avg(total_volume) AS avg_daily_volume
FROM daily_bars
JOIN universe USING (symbol)
GROUP BY symbol, list_pos
HAVING avg(total_volume) > 1000000
