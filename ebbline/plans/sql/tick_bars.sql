-- One-minute bars from trade prints.
SELECT symbol, date_trunc('minute', ts) AS bar_start,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, sum(quantity)::BIGINT AS volume,
       count(*) AS prints, sum(price * quantity) / sum(quantity) AS vwap
FROM session_prints
GROUP BY ALL
