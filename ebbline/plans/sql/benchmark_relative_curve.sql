-- Returns and growth of each run and of the benchmark on their common dates.
WITH closes AS (
    SELECT trade_date, arg_max(close, fetched_at) AS close
    FROM benchmark_prices
    WHERE isfinite(close) AND close > 0
    GROUP BY trade_date
)
SELECT run_id, trade_date, equity / lag(equity) OVER run - 1 AS strategy_ret,
       close / lag(close) OVER run - 1 AS benchmark_ret, strategy_ret - benchmark_ret AS excess_ret,
       equity / first_value(equity) OVER run AS strategy_growth,
       close / first_value(close) OVER run AS benchmark_growth
FROM daily_returns
JOIN closes USING (trade_date)
WINDOW run AS (PARTITION BY run_id ORDER BY trade_date)
