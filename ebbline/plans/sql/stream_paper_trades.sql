-- The two orders of every look-ahead-free trade.
SELECT symbol, trade_date, 'buy' AS side, entry_time AS ts, entry_price AS price, shares,
       'signal' AS reason
FROM causal_trades
UNION ALL
SELECT symbol, trade_date, 'sell', exit_time, exit_price, shares, exit_reason
FROM causal_trades
