-- Per sensor: first and last reading time, latest value, number of readings.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
)
SELECT id, min(eventTime) AS first_time, max(eventTime) AS last_time,
       first(v ORDER BY t DESC, seq ASC) AS last_value, count(*) AS readings
FROM r GROUP BY id
