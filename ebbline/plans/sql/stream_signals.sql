-- Every bar that is a dip.
SELECT symbol, trade_date, bar_idx, ts, close, z
FROM bars_ingest
JOIN bar_zscores USING (symbol, trade_date, bar_idx)
WHERE z <= -0.65 + 1e-9
