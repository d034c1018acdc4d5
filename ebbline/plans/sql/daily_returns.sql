-- Each run's last positive equity of every date, and its return.
SELECT *, equity / lag(equity) OVER (PARTITION BY run_id ORDER BY trade_date) - 1 AS ret
FROM (SELECT run_id, ts::DATE AS trade_date, last(equity ORDER BY ts, line_no) AS equity
      FROM equity_curves
      WHERE ts IS NOT NULL AND isfinite(equity) AND equity > 0
      GROUP BY ALL)
