-- Every stretch that a run spends below an earlier peak.
WITH peaked AS (
    SELECT *, max(equity) OVER run AS peak, row_number() OVER run AS place
    FROM daily_returns
    WINDOW run AS (PARTITION BY run_id ORDER BY trade_date)
), stretches AS (
    SELECT run_id, min(trade_date) AS start_date, max(trade_date) AS end_date,
           first(trade_date ORDER BY equity, trade_date) AS trough_date,
           min(equity / peak - 1) AS depth, max(place) + 1 AS place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY run_id ORDER BY place) AS stretch
          FROM peaked
          WHERE equity < peak)
    GROUP BY run_id, stretch
)
SELECT run_id, start_date, end_date, trough_date, trade_date AS recovery_date, depth,
       (end_date - start_date + 1)::INT AS days
FROM stretches
LEFT JOIN peaked USING (run_id, place)
