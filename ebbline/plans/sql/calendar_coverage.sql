-- Each symbol's coverage of each date preset.
WITH presets(run_mode, first_day, last_day) AS (
    VALUES ('JAN', DATE '2024-01-02', DATE '2024-01-31'),
           ('FEB', DATE '2024-02-01', DATE '2024-02-29'),
           ('JAN_FEB', DATE '2024-01-02', DATE '2024-02-29'),
           ('JAN_JUN', DATE '2024-01-02', DATE '2024-06-28'),
           ('JUL_SEP', DATE '2024-07-01', DATE '2024-09-30'),
           ('OCT_DEC', DATE '2024-10-01', DATE '2024-12-31'),
           ('FULL_YEAR', DATE '2024-01-02', DATE '2024-12-31')
), days AS (
    SELECT run_mode, symbol, trade_date, bars,
           count(t.daily_close) OVER (
               PARTITION BY run_mode, symbol ORDER BY trade_date ROWS 4 PRECEDING
           ) AS closes
    FROM daily_trend t
    LEFT JOIN daily_bars USING (symbol, trade_date)
    JOIN presets ON trade_date BETWEEN first_day AND last_day
)
SELECT run_mode, symbol, count(*)::INT AS weekdays, count(bars)::INT AS days_with_bars,
       coalesce(sum(bars), 0)::BIGINT AS bars,
       min(trade_date) FILTER (closes = 5) AS first_trend_date
FROM days
GROUP BY run_mode, symbol
