-- The five-weekday average close of each symbol on every weekday.
SELECT symbol, trade_date, daily_close,
       if(count(daily_close) OVER five = 5, avg(daily_close) OVER five, NULL) AS daily_sma,
       coalesce(daily_close - daily_sma > 1e-9, false) AS trend_up
FROM (SELECT symbol, unnest((SELECT list(trade_date) FROM weekdays)) AS trade_date
      FROM (SELECT DISTINCT symbol FROM daily_bars))
LEFT JOIN daily_bars USING (symbol, trade_date)
WINDOW five AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING)
