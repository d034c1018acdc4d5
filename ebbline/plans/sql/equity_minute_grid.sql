-- Each run's latest finite equity at every clock minute.
WITH grid AS (
    SELECT run_id,
           unnest(generate_series(date_trunc('minute', min(ts)), max(ts), INTERVAL 1 MINUTE)) AS ts
    FROM run_snapshots
    GROUP BY run_id
), known AS (
    SELECT run_id, ts, arg_max(equity, seq) AS equity
    FROM run_snapshots
    WHERE isfinite(equity)
    GROUP BY ALL
)
SELECT g.run_id, g.ts, coalesce(equity, 1e6) AS equity
FROM grid g
ASOF LEFT JOIN known k ON k.run_id = g.run_id AND g.ts + INTERVAL 1 MINUTE > k.ts
