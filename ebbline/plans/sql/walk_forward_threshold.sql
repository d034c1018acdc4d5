-- The threshold that earned most on the 20 weekdays before each session, and its result.
WITH options AS (
    SELECT symbol, trade_date, weekday_no, unnest([0.65, 1.0, 1.5, 2.0, 2.5])::DOUBLE AS threshold
    FROM daily_bars
    JOIN weekdays USING (trade_date)
), trained AS (
    SELECT o.symbol, o.trade_date, o.threshold, coalesce(sum(pnl_net), 0) AS train_pnl_net
    FROM options o
    LEFT JOIN (SELECT * FROM threshold_trades JOIN weekdays USING (trade_date)) t
           ON t.symbol = o.symbol AND t.threshold = o.threshold
          AND t.weekday_no BETWEEN o.weekday_no - 20 AND o.weekday_no - 1
    GROUP BY o.symbol, o.trade_date, o.threshold
    QUALIFY train_pnl_net >= max(train_pnl_net) OVER (PARTITION BY o.symbol, o.trade_date) - 1e-6
)
SELECT trained.*, pnl_net IS NOT NULL AS traded, coalesce(pnl_net, 0) AS test_pnl_net
FROM trained
LEFT JOIN threshold_trades USING (symbol, trade_date, threshold)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY threshold) = 1
