-- Each symbol's contribution to each run.
SELECT run_id, symbol, count(*) AS trades, count(*) FILTER (pnl > 0) AS wins,
       sum(pnl) AS total_pnl, max(pnl) AS best_pnl, min(pnl) AS worst_pnl,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS trade_share
FROM archived_trades
GROUP BY run_id, symbol
