-- Each run's Sharpe ratio at three sampling frequencies.
WITH tagged AS (
    SELECT *, true AS clock_minute,
           isodow(ts) <= 5 AND ts::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'
               AS session_minute,
           ts = min(ts) OVER (PARTITION BY run_id)
               OR (isodow(ts) <= 5 AND ts = max(ts) OVER (PARTITION BY run_id, ts::DATE)) AS daily
    FROM equity_minute_grid
), sampled AS (
    SELECT run_id, basis,
           if(chosen, equity, NULL)
           / nullif(lag(equity) OVER (PARTITION BY run_id, basis, chosen ORDER BY ts), 0) - 1 AS ret
    FROM tagged UNPIVOT (chosen FOR basis IN (clock_minute, session_minute, daily))
)
SELECT run_id, basis, count(ret) AS observations,
       if(min(ret) < max(ret), avg(ret) / stddev_samp(ret), 0)
           * sqrt(if(basis = 'daily', 252, 252 * 390)) AS sharpe
FROM sampled
GROUP BY run_id, basis
