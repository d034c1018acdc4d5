-- Each run's running peak and drawdown at every minute.
SELECT *, max(equity) OVER (PARTITION BY run_id ORDER BY ts) AS peak,
       (equity - peak) / nullif(peak, 0) AS drawdown
FROM equity_minute_grid
