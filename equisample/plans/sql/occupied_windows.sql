-- Each occupied one-second window: count, sum, latest reading, and the mean
-- including the carry (the latest earlier reading of the sensor).
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), rb AS (
  SELECT *, t - (((t % 1000) + 1000) % 1000) AS b FROM r
), latest AS (
  SELECT id, t, arg_min(v, seq) AS v FROM rb GROUP BY id, t
), occ AS (
  SELECT id, b, count(*) AS n, sum(v) AS total, first(v ORDER BY t DESC, seq ASC) AS last_value
  FROM rb GROUP BY id, b
), c AS (
  SELECT o.*, l.v AS carry FROM occ o ASOF LEFT JOIN latest l ON o.id = l.id AND o.b > l.t
)
SELECT id, make_timestamp(b * 1000) AS windowStart, n AS readings, total, last_value,
       CASE WHEN carry IS NULL THEN total / n ELSE (total + carry) / (n + 1) END AS value
FROM c
