-- Each real trade print of market hours, once.
SELECT DISTINCT *
FROM ticks
WHERE isfinite(price) AND price > 0 AND quantity > 0
  AND ts::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'
