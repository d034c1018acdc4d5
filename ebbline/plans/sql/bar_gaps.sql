-- The stretches of session minutes without a positive close.
WITH slots AS (
    SELECT symbol, trade_date, trade_date + to_minutes(unnest(range(570, 961))) AS slot
    FROM daily_bars
), uncovered AS (
    SELECT *, slot - to_minutes(row_number() OVER (PARTITION BY symbol, trade_date ORDER BY slot))
                  AS stretch
    FROM slots
    ANTI JOIN (SELECT *, date_trunc('minute', ts) AS slot FROM bars_ingest WHERE close > 0)
        USING (symbol, trade_date, slot)
)
SELECT symbol, trade_date, min(slot) AS gap_start, max(slot) AS gap_end, count(*)::INT AS minutes
FROM uncovered
GROUP BY symbol, trade_date, stretch
