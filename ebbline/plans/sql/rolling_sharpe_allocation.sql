-- Weights in proportion to each symbol's Sharpe ratio on the run's last 20 dates.
WITH scored AS (
    SELECT run_id, trade_date, symbol,
           if(stddev_samp(pnl) OVER w < 1e-6 OR abs(avg(pnl) OVER w) < 1e-6, 0,
              avg(pnl) OVER w / stddev_samp(pnl) OVER w * sqrt(252)) AS score
    FROM daily_profits
    WINDOW w AS (PARTITION BY run_id, symbol ORDER BY trade_date
                 ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 5 AND trade_date > first_date
)
SELECT *, if(score > 0, score / sum(greatest(score, 0)) OVER (PARTITION BY run_id, trade_date), 0)
              AS weight
FROM scored
