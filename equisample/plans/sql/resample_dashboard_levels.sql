-- The resampling rule at three window widths, each stated from the readings themselves.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), rb AS (
  SELECT *, t - (((t % w) + w) % w) AS b FROM r, (VALUES (60000), (600000), (3600000)) widths(w)
), grid AS (
  SELECT id, w, unnest(generate_series(min(b), max(b), w)) AS ws FROM rb GROUP BY id, w
), latest AS (
  SELECT id, t, arg_min(v, seq) AS v FROM r GROUP BY id, t
), members AS (
  SELECT id, w, b AS ws, v FROM rb
  UNION ALL
  SELECT g.id, g.w, g.ws, l.v FROM grid g ASOF JOIN latest l ON g.id = l.id AND g.ws > l.t
)
SELECT id, sum(v) / count(*) AS value, make_timestamp(ws * 1000) AS windowStart, CAST(w AS BIGINT) AS windowSize
FROM members GROUP BY id, w, ws
