-- Each run's excess return, beta, alpha and correlation against the benchmark.
SELECT run_id, count(*) AS days, avg(excess_ret) * 252 AS excess_return,
       if(min(benchmark_ret) < max(benchmark_ret), regr_slope(strategy_ret, benchmark_ret), NULL)
           AS beta,
       252 * (avg(strategy_ret) - beta * avg(benchmark_ret)) AS alpha,
       if(beta IS NOT NULL AND min(strategy_ret) < max(strategy_ret),
          corr(strategy_ret, benchmark_ret), NULL) AS correlation
FROM benchmark_relative_curve
WHERE strategy_ret IS NOT NULL
GROUP BY run_id
