-- Hourly equally sampled values per sensor, stated as window members:
-- each window's own readings plus the latest earlier reading, averaged.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), rb AS (
  SELECT *, t - (((t % 3600000) + 3600000) % 3600000) AS b FROM r
), grid AS (
  SELECT id, unnest(generate_series(min(b), max(b), 3600000)) AS ws FROM rb GROUP BY id
), latest AS (
  SELECT id, t, arg_min(v, seq) AS v FROM rb GROUP BY id, t
), members AS (
  SELECT rb.id, rb.b AS ws, rb.v FROM rb JOIN grid g ON g.id = rb.id AND g.ws = rb.b
  UNION ALL
  SELECT g.id, g.ws, l.v FROM grid g ASOF JOIN latest l ON g.id = l.id AND g.ws > l.t
)
SELECT id, sum(v) / count(*) AS value, make_timestamp(ws * 1000) AS windowStart,
       CAST(3600000 AS BIGINT) AS windowSize, 'oracle' AS info
FROM members GROUP BY id, ws
