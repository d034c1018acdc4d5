-- The trades of the five-minute configuration.
WITH rolled AS (
    SELECT *, lead(bar_start) OVER day AS fill_time, lead(open) OVER day AS fill_price,
           if(count(close) OVER twenty = 20, close - avg(close) OVER twenty, NULL) AS gap,
           if(abs(gap) < 1e-9, 0, gap / greatest(stddev_pop(close) OVER twenty, 0.0001)) AS z,
           coalesce(lag(close) OVER day, close) AS prior,
           greatest(abs(high - low), abs(high - prior), abs(low - prior)) AS true_range
    FROM five_minute_bars
    WHERE bar_start::TIME < TIME '15:45:00'
    WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY bar_start),
           twenty AS (PARTITION BY symbol, trade_date ORDER BY bar_start ROWS 19 PRECEDING)
), averaged AS (
    SELECT *, coalesce(avg(true_range) OVER (
                  PARTITION BY symbol, trade_date ORDER BY bar_start ROWS 13 PRECEDING
              ), 0.0001) AS atr
    FROM rolled
), sized AS (
    SELECT *, greatest(atr, fill_price * greatest(atr / close, 0.0001), 0.0001) AS risk,
           least(floor(1e6 * 0.0025 / risk), floor(1e6 * 0.05 / greatest(fill_price, 1e-6)))::BIGINT
               AS planned,
           planned - if((planned * fill_price) % fill_price > fill_price / 2, 1, 0) AS shares
    FROM averaged
    WHERE z < -1.5 - 1e-9 AND fill_price IS NOT NULL
), entries AS (
    SELECT symbol, trade_date, fill_time AS entry_time, fill_price AS entry_price, shares
    FROM sized
    WHERE shares > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_start) = 1
), exits AS (
    SELECT symbol, trade_date, fill_time, fill_price,
           CASE WHEN (fill_price - entry_price) / entry_price <= -0.02 THEN 'stop'
                WHEN (fill_price - entry_price) / entry_price >= 0.02 THEN 'target'
                WHEN z >= 0 THEN 'reverted'
                WHEN fill_time >= entry_time + INTERVAL 60 MINUTE THEN 'timeout' END AS met
    FROM entries
    JOIN rolled USING (symbol, trade_date)
    WHERE fill_time > entry_time AND fill_price IS NOT NULL AND met IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_start) = 1
), quotes AS (
    SELECT symbol, trade_date, arg_max(close, bar_start) AS quote
    FROM rolled
    WHERE close IS NOT NULL
    GROUP BY ALL
)
SELECT entries.*, coalesce(fill_time, trade_date + TIME '15:45:00') AS exit_time,
       coalesce(fill_price, quote) AS exit_price, coalesce(met, 'eod') AS exit_reason,
       (exit_price - entry_price) * shares AS pnl, pnl - 0.022::DOUBLE * shares AS pnl_net
FROM entries
JOIN quotes USING (symbol, trade_date)
LEFT JOIN exits USING (symbol, trade_date)
