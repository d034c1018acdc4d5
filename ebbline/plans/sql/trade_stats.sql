-- Win rate, mean win and loss, profit factor and population skewness of each run.
SELECT run_id, count(*) AS trades, count(*) - count(pnl) AS unpriced,
       count(*) FILTER (pnl > 0) / count(*) AS win_rate,
       avg(pnl) FILTER (pnl > 0) AS avg_win, avg(pnl) FILTER (pnl <= 0) AS avg_loss,
       sum(pnl) AS total_pnl,
       coalesce(sum(pnl) FILTER (pnl > 0), 0) / -sum(pnl) FILTER (pnl < 0) AS profit_factor,
       if(count(pnl) >= 3 AND min(pnl) < max(pnl), avg(gap ** 3) / avg(gap ** 2) ** 1.5, NULL)
           AS pnl_skew
FROM (SELECT *, pnl - avg(pnl) OVER (PARTITION BY run_id) AS gap FROM archived_trades)
GROUP BY run_id
