-- Archived trades in the report's layout.
SELECT trade_id, run_id, entry_time AS TimeOfSignal, t.symbol AS Ticker, entry_price AS EntryPrice,
       entry_price * 0.978 AS StopLoss, entry_price * 1.10 AS TargetPrice, pnl AS RealizedPnL,
       daily_sma AS DailySMAValue, z_score AS ZScore
FROM archived_trades t
LEFT JOIN daily_trend d ON d.symbol = t.symbol AND d.trade_date = entry_time::DATE
