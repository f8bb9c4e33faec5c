-- Full outer join of a fixed 08:00-09:00 one-second grid per sensor with the
-- sensor's occupied buckets.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), rb AS (
  SELECT *, t - (((t % 1000) + 1000) % 1000) AS b FROM r
), grid AS (
  SELECT DISTINCT id, unnest(generate_series(1770019200000, 1770022800000, 1000)) AS ws FROM rb
), occ AS (
  SELECT id, b AS ws, count(*) AS n FROM rb GROUP BY id, b
)
SELECT coalesce(g.id, o.id) AS id, make_timestamp(coalesce(g.ws, o.ws) * 1000) AS windowStart,
       g.ws IS NOT NULL AS in_grid, coalesce(o.n, 0) AS readings
FROM grid g FULL OUTER JOIN occ o ON g.id = o.id AND g.ws = o.ws
