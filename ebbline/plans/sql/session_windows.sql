-- Each day's steps, and its slots of step and listed symbol that have no next bar.
WITH days AS (
    SELECT trade_date, count(*) AS symbols, max(bars)::INT AS longest, 3 AS first_step,
           longest - 7 AS last_step, greatest(0, longest - 9) AS steps
    FROM daily_bars
    GROUP BY trade_date
)
SELECT *,
       steps * (SELECT count(*) FROM universe)
       - (SELECT count(*) FROM bars_ingest b
          WHERE b.trade_date = days.trade_date AND bar_idx - 1 BETWEEN first_step AND last_step)
           AS missing_slots
FROM days
