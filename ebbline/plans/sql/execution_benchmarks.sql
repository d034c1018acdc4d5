-- Each entry price against the mean prices of the following half hour.
SELECT trade_id, count(close) AS bars, avg(close) AS twap,
       sum(close * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap,
       entry_price / twap AS entry_to_twap, entry_price / vwap AS entry_to_vwap
FROM archived_trades t
LEFT JOIN (SELECT * FROM bars_ingest WHERE close > 0) b
       ON b.symbol = t.symbol AND ts >= entry_time AND ts < entry_time + INTERVAL 30 MINUTE
GROUP BY trade_id, entry_price
