-- Every bar with all its indicators and its day's trend.
SELECT symbol, trade_date, bar_idx, ts, open, high, low, close, volume,
       ret, roll_mean, roll_std, z, vol15, atr, volatility, daily_close, daily_sma
FROM bars_ingest
JOIN bar_returns_volume USING (symbol, trade_date, bar_idx)
JOIN bar_zscores USING (symbol, trade_date, bar_idx)
JOIN bar_volatility USING (symbol, trade_date, bar_idx)
JOIN daily_trend USING (symbol, trade_date)
