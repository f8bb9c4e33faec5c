-- Every sensor's latest reading strictly before 2026-02-02 09:00 UTC.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
)
SELECT id, first(eventTime ORDER BY t DESC, seq ASC) AS eventTime, first(v ORDER BY t DESC, seq ASC) AS value,
       first(seq ORDER BY t DESC, seq ASC) AS seq
FROM r WHERE t < 1770022800000 GROUP BY id
