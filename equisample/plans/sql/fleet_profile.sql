-- The one-second series of every sensor, summarised by the last part of the id.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), rb AS (
  SELECT *, t - (((t % 1000) + 1000) % 1000) AS b FROM r
), grid AS (
  SELECT id, unnest(generate_series(min(b), max(b), 1000)) AS ws FROM rb GROUP BY id
), latest AS (
  SELECT id, t, arg_min(v, seq) AS v FROM rb GROUP BY id, t
), members AS (
  SELECT rb.id, rb.b AS ws, rb.v FROM rb JOIN grid g ON g.id = rb.id AND g.ws = rb.b
  UNION ALL
  SELECT g.id, g.ws, l.v FROM grid g ASOF JOIN latest l ON g.id = l.id AND g.ws > l.t
), series AS (
  SELECT id, ws, sum(v) / count(*) AS value FROM members GROUP BY id, ws
), marked AS (
  SELECT regexp_extract(id, '[^/]*$') AS quantity, ws, value::VARCHAR = 'nan' AS nan, value FROM series
)
SELECT quantity, make_timestamp(ws * 1000) AS windowStart, count(*) AS sensors, count(*) FILTER (nan) AS nan_values,
       sum(value) FILTER (NOT nan) AS total, avg(value) FILTER (NOT nan) AS mean,
       min(value) FILTER (NOT nan) AS lowest, max(value) FILTER (NOT nan) AS highest
FROM marked GROUP BY quantity, ws
