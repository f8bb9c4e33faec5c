-- Each sensor's one-second grid from its first to its last bucket.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), rb AS (
  SELECT *, t - (((t % 1000) + 1000) % 1000) AS b FROM r
)
SELECT id, make_timestamp(unnest(generate_series(min(b), max(b), 1000)) * 1000) AS windowStart
FROM rb GROUP BY id
