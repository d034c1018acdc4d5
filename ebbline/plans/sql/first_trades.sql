-- The first 40 trades of each run.
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY trade_id)::INT AS place, trade_id,
       symbol, entry_time, entry_price, entry_price * 0.978 AS stop_loss,
       entry_price * 1.10 AS target_price, pnl
FROM archived_trades
QUALIFY place <= 40
