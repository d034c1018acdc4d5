-- The orders of each day's steps, with the first gate that each fails.
SELECT o.*, trend_up,
       coalesce(median_volume > 0 AND vol15 >= 0.35 * median_volume - 1e-9, false) AS has_volume,
       CASE WHEN (fill_price > 0) IS NOT TRUE THEN 'price_fail'
            WHEN (z <= -0.65 + 1e-9) IS NOT TRUE THEN 'z_fail'
            WHEN NOT has_volume THEN 'vol_fail'
            WHEN NOT trend_up THEN 'trend_fail'
            ELSE 'pass' END AS reason
FROM bar_orders o
JOIN daily_bars USING (symbol, trade_date)
JOIN daily_trend USING (symbol, trade_date)
JOIN session_windows USING (trade_date)
WHERE bar_idx BETWEEN first_step AND last_step
