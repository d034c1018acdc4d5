-- The rules that archived trades break.
WITH tested AS (
    SELECT trade_id, run_id, symbol,
           (SELECT count(*) FROM trade_log l WHERE l.trade_id = t.trade_id) > 1 AS repeated,
           (entry_price > 0) IS NOT TRUE AS bad_entry_price,
           (exit_price > 0) IS NOT TRUE AS bad_exit_price,
           exit_time <= entry_time AS exit_not_after_entry,
           exit_time::DATE > entry_time::DATE AS overnight,
           row_number() OVER (
               PARTITION BY run_id, symbol, entry_time::DATE ORDER BY entry_time, trade_id
           ) > 1 AS second_entry
    FROM archived_trades t
)
SELECT trade_id, rule, run_id, symbol
FROM tested UNPIVOT (broken FOR rule IN (
    repeated, bad_entry_price, bad_exit_price, exit_not_after_entry, overnight, second_entry
))
WHERE broken
