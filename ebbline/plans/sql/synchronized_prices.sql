-- Each symbol's latest price of the day at every session minute.
WITH usable AS (
    SELECT symbol, ts::DATE AS day, ts, arg_max(price, tick_id) AS price
    FROM ticks
    WHERE isfinite(price) AND price > 0
    GROUP BY ALL
), grid AS (
    SELECT symbol, day, day + to_minutes(unnest(range(570, 961))) AS grid_ts
    FROM (SELECT DISTINCT symbol, day FROM usable)
)
SELECT g.symbol, grid_ts, price, ts AS price_ts
FROM grid g
ASOF LEFT JOIN usable u ON u.symbol = g.symbol AND u.day = g.day AND g.grid_ts >= u.ts
