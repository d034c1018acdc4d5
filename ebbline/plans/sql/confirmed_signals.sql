-- Passing steps with the length of their dip, which must be three bars.
WITH streaks AS (
    SELECT symbol, trade_date, bar_idx,
           row_number() OVER (PARTITION BY symbol, trade_date, dip ORDER BY bar_idx)::INT AS streak
    FROM (SELECT *, bar_idx - row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_idx)
                        AS dip
          FROM bar_zscores
          WHERE z <= -0.65 + 1e-9)
)
SELECT symbol, trade_date, bar_idx, streak, if(streak >= 3, 'pass', 'confirm_fail') AS reason
FROM signal_gates g
JOIN streaks USING (symbol, trade_date, bar_idx)
WHERE g.reason = 'pass'
