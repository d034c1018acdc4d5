-- Each run's return per calendar month.
WITH months AS (
    SELECT run_id, date_trunc('month', trade_date)::DATE AS month_start,
           arg_max(equity, trade_date) AS end_equity, arg_min(prior, trade_date) AS base
    FROM (SELECT *, coalesce(lag(equity) OVER (PARTITION BY run_id ORDER BY trade_date), equity)
                        AS prior
          FROM daily_returns)
    GROUP BY ALL
)
SELECT run_id, month_start, end_equity, end_equity / base - 1 AS ret,
       end_equity > base AS profitable,
       avg(if(end_equity > base, 1, 0)) OVER (PARTITION BY run_id) AS profitable_share
FROM months
