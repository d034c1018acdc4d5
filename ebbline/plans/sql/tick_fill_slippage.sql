-- Each entry against the next print of its symbol on the same day.
SELECT trade_id, tick_id, ts AS tick_time, price AS tick_price, price - entry_price AS slippage,
       slippage * shares AS slippage_cost
FROM archived_trades t
JOIN ticks k ON k.symbol = t.symbol AND ts::DATE = entry_time::DATE AND ts >= entry_time
WHERE entry_price > 0 AND isfinite(price) AND price > 0
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ts, tick_id) = 1
