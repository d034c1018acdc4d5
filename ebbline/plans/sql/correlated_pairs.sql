-- Each symbol's five most correlated partners of the day, from all pairs.
WITH returns AS (
    SELECT symbol, grid_ts, grid_ts::DATE AS trade_date,
           price / lag(price) OVER (PARTITION BY symbol, grid_ts::DATE ORDER BY grid_ts) - 1 AS ret
    FROM synchronized_prices
    QUALIFY ret IS NOT NULL
), pairs AS (
    SELECT a.trade_date, a.symbol, b.symbol AS partner, count(*)::INTEGER AS minutes,
           corr(a.ret, b.ret) AS correlation
    FROM returns a JOIN returns b ON a.grid_ts = b.grid_ts AND a.symbol <> b.symbol
    GROUP BY a.trade_date, a.symbol, b.symbol
    HAVING minutes >= 30 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
       AND correlation > 1e-9
)
SELECT trade_date, symbol,
       row_number() OVER (PARTITION BY trade_date, symbol
                          ORDER BY round(correlation, 9) DESC, partner)::INTEGER AS place,
       partner, minutes, correlation
FROM pairs
QUALIFY place <= 5
