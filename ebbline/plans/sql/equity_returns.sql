-- Line-to-line returns of carried-forward equity.
WITH carried AS (
    SELECT *, last_value(if(isfinite(equity), equity, NULL) IGNORE NULLS)
                  OVER (PARTITION BY run_id ORDER BY line_no) AS known
    FROM equity_curves
)
SELECT run_id, line_no, ts,
       known / nullif(lag(known) OVER (PARTITION BY run_id ORDER BY line_no), 0) - 1 AS ret
FROM carried
QUALIFY ret IS NOT NULL
