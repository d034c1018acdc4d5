-- Dips that pass the trend and volume gates on the previous weekday's figures.
SELECT o.symbol, o.trade_date, bar_idx, z, fill_time, fill_price
FROM bar_orders o
JOIN weekdays today USING (trade_date)
JOIN weekdays prior ON prior.weekday_no = today.weekday_no - 1
JOIN daily_trend t ON t.symbol = o.symbol AND t.trade_date = prior.trade_date
JOIN daily_bars d ON d.symbol = o.symbol AND d.trade_date = prior.trade_date
WHERE z <= -0.65 + 1e-9 AND fill_price > 0 AND fill_time::TIME <= TIME '15:55:00'
  AND trend_up AND median_volume > 0 AND vol15 >= 0.35 * median_volume - 1e-9
