-- Every step with the first gate that it fails.
SELECT symbol, trade_date, bar_idx, z, fill_time, fill_price, reason
FROM gated_orders
