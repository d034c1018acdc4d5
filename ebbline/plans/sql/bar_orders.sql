-- Every bar that has a next one, with the order that would fill at that next open.
SELECT i.*, n.ts AS fill_time, n.open AS fill_price,
       greatest(atr, fill_price * volatility, 0.0001) AS risk_per_share,
       greatest(0, least(floor(1e6 * 0.035 / risk_per_share),
                         floor(1e6 * 0.05 / greatest(fill_price, 1e-6))))::BIGINT AS planned_shares,
       planned_shares - if((planned_shares * fill_price) % fill_price > fill_price / 2, 1, 0)
           AS shares
FROM indicator_store i
JOIN bars_ingest n
  ON n.symbol = i.symbol AND n.trade_date = i.trade_date AND n.bar_idx = i.bar_idx + 1
