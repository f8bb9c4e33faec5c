-- Per sensor and hour: number of readings, first and last time, latest value.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
)
SELECT id, make_timestamp((t - (((t % 3600000) + 3600000) % 3600000)) * 1000) AS hour, count(*) AS readings,
       min(eventTime) AS first_time, max(eventTime) AS last_time, first(v ORDER BY t DESC, seq ASC) AS last_value
FROM r GROUP BY ALL
