-- Each archived trade once, with null for numbers that are not finite.
SELECT trade_id, run_id, symbol, entry_time, exit_time, shares,
       if(isfinite(entry_price), entry_price, NULL) AS entry_price,
       if(isfinite(exit_price), exit_price, NULL) AS exit_price,
       if(isfinite(z_score), z_score, NULL) AS z_score,
       if(isfinite(gross), gross, NULL) AS pnl
FROM (SELECT DISTINCT *, (exit_price - entry_price) * shares AS gross FROM trade_log)
