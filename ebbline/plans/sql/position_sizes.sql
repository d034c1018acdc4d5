-- The order of every passing step.
SELECT symbol, trade_date, bar_idx, fill_price, risk_per_share, planned_shares, shares,
       shares * fill_price * 1.0007 AS cost
FROM gated_orders
WHERE reason = 'pass'
