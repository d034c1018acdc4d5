-- Return, volatility and Sharpe ratio over each run's last 21 daily returns.
SELECT run_id, trade_date, product(1 + ret) OVER w - 1 AS rolling_return,
       if(min(ret) OVER w < max(ret) OVER w, stddev_samp(ret) OVER w * sqrt(252), 0)
           AS rolling_volatility,
       avg(ret) OVER w * 252 / nullif(rolling_volatility, 0) AS rolling_sharpe
FROM daily_returns
WINDOW w AS (PARTITION BY run_id ORDER BY trade_date ROWS 20 PRECEDING)
QUALIFY count(ret) OVER w = 21
