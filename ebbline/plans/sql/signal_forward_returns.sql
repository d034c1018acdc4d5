-- Later open-to-open returns by z-score band and horizon.
SELECT floor(2 * z + 1e-9)::INT AS z_band, horizon, count(*) AS observations,
       avg(later.open / fill_price - 1) AS mean_return,
       avg(if(later.open > fill_price, 1, 0)) AS up_share
FROM (SELECT *, unnest([1, 5, 15, 30, 60]) AS horizon FROM bar_orders) o
JOIN bars_ingest later
  ON later.symbol = o.symbol AND later.trade_date = o.trade_date
 AND later.bar_idx = o.bar_idx + 1 + horizon
WHERE z IS NOT NULL AND fill_price > 0 AND later.open > 0
GROUP BY ALL
