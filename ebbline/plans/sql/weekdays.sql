-- Every Monday to Friday of the year, holidays included, numbered from 1.
SELECT day::DATE AS trade_date, row_number() OVER (ORDER BY day) AS weekday_no
FROM generate_series(DATE '2024-01-02', DATE '2024-12-31', INTERVAL 1 DAY) AS days(day)
WHERE isodow(day) <= 5
