-- Five-minute bars from the prints that arrived within two minutes.
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, sum(quantity)::BIGINT AS volume,
       count(*) AS prints
FROM session_prints
WHERE received_at <= ts + INTERVAL 2 MINUTE
GROUP BY ALL
