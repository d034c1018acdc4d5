-- Each archived trade's profit under both cost models.
SELECT trade_id, run_id, pnl,
       (exit_price - entry_price) / if(entry_price = 0, 1e-8, entry_price) AS pnl_pct,
       0.0007::DOUBLE * shares * (entry_price + exit_price) AS rate_cost,
       0.022::DOUBLE * shares AS share_cost,
       pnl - rate_cost AS net_by_rate, pnl - share_cost AS net_by_share
FROM archived_trades
