-- Windows whose next one in the series does not start exactly one width later.
SELECT * FROM (
  SELECT id, windowSize, windowStart, lead(windowStart) OVER (PARTITION BY id, windowSize ORDER BY windowStart) AS next_start
  FROM (SELECT DISTINCT id, windowSize, windowStart FROM window_series))
WHERE epoch_us(next_start) - epoch_us(windowStart) <> windowSize * 1000
