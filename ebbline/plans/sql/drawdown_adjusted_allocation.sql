-- Weights in proportion to each symbol's profit over its worst setback on the last 20 run dates.
WITH recent AS (
    SELECT run_id, trade_date, symbol, list(pnl) OVER w AS profits
    FROM daily_profits
    WINDOW w AS (PARTITION BY run_id, symbol ORDER BY trade_date
                 ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 5 AND trade_date > first_date
), paths AS (
    SELECT *, sum(pnl) OVER (PARTITION BY run_id, trade_date, symbol ORDER BY place) AS level
    FROM (SELECT *, unnest(profits) AS pnl, generate_subscripts(profits, 1) AS place FROM recent)
), falls AS (
    SELECT *, greatest(0, max(level) OVER (PARTITION BY run_id, trade_date, symbol ORDER BY place))
              - level AS fall
    FROM paths
), scored AS (
    SELECT run_id, trade_date, symbol,
           if(abs(sum(pnl)) < 1e-6, 0, sum(pnl) / greatest(max(fall), avg(abs(pnl)))) AS score
    FROM falls
    GROUP BY ALL
)
SELECT *, if(score > 0, score / sum(greatest(score, 0)) OVER (PARTITION BY run_id, trade_date), 0)
              AS weight
FROM scored
