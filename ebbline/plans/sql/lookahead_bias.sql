-- Each symbol's monthly results with and without look-ahead.
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
       count(h.shares) AS hindsight_trades, count(c.shares) AS causal_trades,
       coalesce(sum(h.pnl_net), 0) AS hindsight_pnl_net,
       coalesce(sum(c.pnl_net), 0) AS causal_pnl_net,
       hindsight_pnl_net - causal_pnl_net AS bias
FROM independent_trades h
FULL JOIN causal_trades c USING (symbol, trade_date)
GROUP BY symbol, month_start
