-- Each archived run's trades and performance, from a curve with a row for every clock minute.
WITH used AS (
    FROM archived_trades WHERE entry_price > 0 AND exit_price > 0 AND exit_time > entry_time
), grid AS (
    SELECT run_id, unnest(range(date_trunc('day', min(entry_time)),
                                max(exit_time) + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS ts
    FROM used GROUP BY run_id
), balances AS (
    SELECT run_id, ts, sum(sum(amount)) OVER (PARTITION BY run_id ORDER BY ts) AS paid
    FROM (SELECT run_id, unnest([entry_time, exit_time]) AS ts,
                 unnest([-shares * entry_price * 1.0007, shares * exit_price * 0.9993]) AS amount
          FROM used)
    GROUP BY run_id, ts
), quotes AS (
    SELECT symbol, ts, last(open ORDER BY row_id) AS open FROM bars_ingest GROUP BY ALL
), held AS (
    SELECT run_id, ts, sum(shares * if(open > 0, open, entry_price)) AS value
    FROM (SELECT *, unnest(range(date_trunc('minute', entry_time), exit_time, INTERVAL 1 MINUTE)) AS ts
          FROM used)
    LEFT JOIN quotes USING (symbol, ts)
    WHERE ts >= entry_time
    GROUP BY ALL
), curve AS (
    SELECT *, equity / nullif(lag(equity) OVER run, 0) - 1 AS ret,
           equity / nullif(max(equity) OVER run, 0) - 1 AS drawdown
    FROM (SELECT g.run_id, g.ts, 1e6 + coalesce(paid, 0) + coalesce(value, 0) AS equity
          FROM grid g
          LEFT JOIN held h ON h.run_id = g.run_id AND h.ts = g.ts
          ASOF LEFT JOIN balances b ON b.run_id = g.run_id AND g.ts >= b.ts)
    WINDOW run AS (PARTITION BY run_id ORDER BY ts)
), performance AS (
    SELECT run_id, arg_max(equity, ts) AS final_capital, count(*) AS minutes,
           final_capital / nullif(arg_min(equity, ts), 0) - 1 AS total_return,
           pow(1 + total_return, 252 / greatest(1, max(ts)::DATE - min(ts)::DATE)) - 1 AS yearly,
           min(drawdown) AS max_drawdown,
           coalesce(avg(ret) / nullif(stddev_samp(ret), 0) * sqrt(252 * 390), 0) AS sharpe
    FROM curve GROUP BY run_id
), totals AS (
    SELECT run_id, count(*) AS trades, sum(pnl) AS total_pnl, avg((pnl > 0)::INTEGER) AS win_rate,
           sum(0.0007 * shares * (entry_price + exit_price)) AS costs
    FROM used GROUP BY run_id
), logged AS (
    SELECT run_id, count(*) AS logged FROM archived_trades GROUP BY run_id
)
SELECT run_id, trades, logged - trades AS set_aside, total_pnl AS pnl, costs, win_rate, final_capital,
       minutes, total_return, if(isfinite(yearly), yearly, NULL) AS annualized_return, max_drawdown,
       sharpe
FROM totals JOIN logged USING (run_id) JOIN performance USING (run_id)
