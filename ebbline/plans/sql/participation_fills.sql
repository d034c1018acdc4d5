-- What each purchase gets by taking a tenth of every bar's volume for half an hour.
WITH offered AS (
    SELECT trade_id, run_id, shares, close, coalesce(floor(0.1 * volume), 0) AS offer,
           sum(offer) OVER (PARTITION BY trade_id ORDER BY ts, row_id ROWS UNBOUNDED PRECEDING)
               AS so_far,
           least(shares, so_far) - least(shares, so_far - offer) AS taken
    FROM archived_trades t
    LEFT JOIN (SELECT * FROM bars_ingest WHERE close > 0 AND volume > 0) b
           ON b.symbol = t.symbol AND ts >= entry_time AND ts < entry_time + INTERVAL 30 MINUTE
    WHERE shares > 0
)
SELECT trade_id, run_id, shares, sum(taken)::BIGINT AS filled,
       (count(*) FILTER (taken > 0))::INT AS bars_used,
       sum(taken * close) / nullif(filled, 0) AS fill_price
FROM offered
GROUP BY trade_id, run_id, shares
