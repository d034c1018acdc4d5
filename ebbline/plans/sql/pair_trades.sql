-- The first trade on the spread of each symbol and its closest partner of the previous weekday.
WITH pairs AS (
    SELECT DISTINCT trade_date AS found_on, least(symbol, partner) AS symbol_a,
           greatest(symbol, partner) AS symbol_b
    FROM correlated_pairs WHERE place = 1
), spreads AS (
    SELECT a.grid_ts::DATE AS trade_date, symbol_a, symbol_b, a.grid_ts, a.price AS a, b.price AS b,
           ln(a.price / b.price) AS spread
    FROM pairs
    JOIN synchronized_prices a ON a.symbol = symbol_a AND found_on = a.grid_ts::DATE
         - CASE isodow(a.grid_ts) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END
    JOIN synchronized_prices b ON b.symbol = symbol_b AND b.grid_ts = a.grid_ts
    WHERE a.grid_ts::TIME <= '15:45'
), scored AS (
    SELECT trade_date, symbol_a, symbol_b, grid_ts, spread - avg(spread) OVER recent AS gap,
           CASE WHEN count(spread) OVER recent < 20 THEN NULL WHEN abs(gap) < 1e-9 THEN 0
                ELSE gap / greatest(stddev_pop(spread) OVER recent, 1e-4) END AS z,
           lead({ts: grid_ts, a: a, b: b}) OVER day AS fill
    FROM spreads
    WINDOW day AS (PARTITION BY trade_date, symbol_a, symbol_b ORDER BY grid_ts),
           recent AS (day ROWS 19 PRECEDING)
), entries AS (
    SELECT trade_date, symbol_a, symbol_b, min(grid_ts) AS signalled, min(fill) AS entry,
           arg_min(z, grid_ts) AS entry_z, if(entry_z < 0, 1, -1) AS side
    FROM scored WHERE abs(z) > 1.5 + 1e-9 AND fill.ts::TIME < '15:45'
    GROUP BY trade_date, symbol_a, symbol_b
), exits AS (
    SELECT trade_date, symbol_a, symbol_b, side, entry, entry_z, max(fill) AS late,
           min(fill) FILTER (grid_ts > signalled AND side * z >= 0) AS early
    FROM entries JOIN scored USING (trade_date, symbol_a, symbol_b)
    GROUP BY ALL
)
SELECT trade_date, symbol_a, symbol_b, side, entry.ts AS entry_time, entry_z, sale.ts AS exit_time,
       if(early IS NULL, 'eod', 'reverted') AS exit_reason,
       side * (sale.a / entry.a - sale.b / entry.b) AS ret,
       ret - 0.0007 * (2 + sale.a / entry.a + sale.b / entry.b) AS ret_net
FROM (SELECT *, coalesce(early, late) AS sale FROM exits)
