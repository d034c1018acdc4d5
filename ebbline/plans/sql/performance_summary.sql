-- Each run's return, drawdown and Sharpe ratio on its minute grid.
WITH runs AS (
    SELECT run_id, count(*) AS minutes,
           arg_max(equity, ts) / nullif(arg_min(equity, ts), 0) - 1 AS total_return,
           pow(1 + total_return, 252 / greatest(1, max(ts)::DATE - min(ts)::DATE)) - 1 AS yearly,
           min(drawdown) AS max_drawdown
    FROM drawdown_series
    GROUP BY run_id
)
SELECT run_id, minutes, total_return, if(isfinite(yearly), yearly, NULL) AS annualized_return,
       max_drawdown, sharpe
FROM runs
JOIN sharpe_by_frequency USING (run_id)
WHERE basis = 'clock_minute'
