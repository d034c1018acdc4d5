-- Each symbol's results under each entry threshold.
SELECT threshold, symbol, count(*) AS trades, count(*) FILTER (pnl > 0) AS wins, sum(pnl) AS pnl,
       sum(pnl_net) AS pnl_net
FROM threshold_trades
GROUP BY threshold, symbol
