-- Each run's risk figures on daily returns.
SELECT run_id, count(ret) AS days,
       arg_max(equity, trade_date) / arg_min(equity, trade_date) - 1 AS total_return,
       stddev_samp(ret) * sqrt(252) AS volatility,
       if(min(ret) < max(ret), avg(ret) / stddev_samp(ret) * sqrt(252), NULL) AS sharpe,
       avg(ret) / sqrt(sum(ret * ret) FILTER (ret < 0) / count(ret)) * sqrt(252) AS sortino,
       min(equity / peak - 1) AS max_drawdown, max(ret) AS best_day, min(ret) AS worst_day
FROM (SELECT *, max(equity) OVER (PARTITION BY run_id ORDER BY trade_date) AS peak
      FROM daily_returns)
GROUP BY run_id
