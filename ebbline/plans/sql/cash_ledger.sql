-- Each run's cash after every purchase and sale.
WITH payments AS (
    SELECT trade_id, 'buy' AS side, run_id, entry_time AS ts,
           -shares * entry_price * 1.0007 AS amount
    FROM archived_trades WHERE entry_price + exit_price IS NOT NULL
    UNION ALL
    SELECT trade_id, 'sell', run_id, exit_time, shares * exit_price * 0.9993
    FROM archived_trades WHERE entry_price + exit_price IS NOT NULL
)
SELECT *, 1e6 + sum(amount) OVER (PARTITION BY run_id ORDER BY ts, trade_id, side) AS cash
FROM payments
