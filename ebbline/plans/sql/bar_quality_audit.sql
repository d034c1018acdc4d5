-- Counts of each delivered file's defects.
SELECT symbol, file_name, count(*) AS lines,
       count(*) FILTER (ts IS NULL) AS untimed,
       count(*) FILTER (inside) AS in_hours,
       count(*) FILTER (NOT inside) AS off_hours,
       count(*) FILTER (inside) - count(DISTINCT ts) FILTER (inside) AS repeated_times,
       count(*) FILTER (inside AND priced IS NOT TRUE) AS bad_prices,
       count(*) FILTER (inside AND isfinite(volume) IS NOT TRUE) AS missing_volume
FROM (SELECT *, ts::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00' AS inside,
             isfinite(open + high + low + close) AND least(open, high, low, close) > 0 AS priced
      FROM timed_lines)
GROUP BY symbol, file_name
