-- Each reading's one-second and one-hour window starts, rounding down.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
)
SELECT seq, id, t AS t_ms, t - (((t % 1000) + 1000) % 1000) AS bucket_1s,
       t - (((t % 3600000) + 3600000) % 3600000) AS bucket_1h
FROM r
