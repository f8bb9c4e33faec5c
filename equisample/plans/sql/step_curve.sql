-- Step-curve vertices: (tk, vk) at 2k and (tk, vk-1) at 2k-1.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), k AS (
  SELECT id, eventTime, v, row_number() OVER (PARTITION BY id ORDER BY eventTime, seq) - 1 AS k,
         lag(v) OVER (PARTITION BY id ORDER BY eventTime, seq) AS pv
  FROM r
)
SELECT id, 2 * k AS vertex, eventTime AS time, v AS value FROM k
UNION ALL
SELECT id, 2 * k - 1, eventTime, pv FROM k WHERE k > 0
