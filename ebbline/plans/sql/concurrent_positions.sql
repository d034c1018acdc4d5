-- The positions that each run holds whenever one opens or closes.
WITH held AS (
    SELECT * FROM archived_trades WHERE exit_time > entry_time
), instants AS (
    SELECT run_id, entry_time AS ts FROM held UNION SELECT run_id, exit_time FROM held
)
SELECT run_id, ts, count(*) FILTER (entry_time = ts) AS opened,
       count(*) FILTER (exit_time = ts) AS closed,
       count(*) FILTER (ts < exit_time) AS open_positions, open_positions > 14 AS over_limit
FROM instants
JOIN held USING (run_id)
WHERE ts BETWEEN entry_time AND exit_time
GROUP BY run_id, ts
