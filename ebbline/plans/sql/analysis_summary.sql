-- Coverage and rounded performance figures of each equity file.
WITH files AS (
    SELECT run_id, count(*) AS records, min(ts) AS start_time, max(ts) AS end_time,
           arg_max(equity, line_no) FILTER (isfinite(equity))
           / nullif(arg_min(equity, line_no) FILTER (isfinite(equity)), 0) - 1 AS total_return
    FROM equity_curves
    GROUP BY run_id
), compounded AS (
    SELECT *, product(1 + ret) OVER (PARTITION BY run_id ORDER BY line_no) AS wealth
    FROM equity_returns
), figures AS (
    SELECT run_id, min(wealth / nullif(peak, 0) - 1) AS drawdown,
           if(min(ret) < max(ret), avg(ret) / stddev_samp(ret) * sqrt(252), NULL) AS ratio
    FROM (SELECT *, max(wealth) OVER (PARTITION BY run_id ORDER BY line_no) AS peak FROM compounded)
    GROUP BY run_id
)
SELECT run_id, records, start_time, end_time, round_even(100 * total_return, 2) AS total_return_pct,
       round_even(100 * drawdown, 2) AS max_drawdown_pct, round_even(ratio, 3) AS sharpe
FROM files
LEFT JOIN figures USING (run_id)
