-- Each run's latest equity, peak and drawdowns over its positive snapshots.
WITH peaked AS (
    SELECT *, max(equity) OVER (PARTITION BY run_id ORDER BY ts, seq) AS so_far
    FROM (SELECT DISTINCT * FROM run_snapshots WHERE isfinite(equity) AND equity > 0)
)
SELECT run_id, count(*) AS snapshots, max(ts) AS last_ts,
       last(equity ORDER BY ts, seq) AS last_equity, max(equity) AS peak,
       last_equity / peak - 1 AS drawdown, min(equity / so_far - 1) AS max_drawdown
FROM peaked
GROUP BY run_id
