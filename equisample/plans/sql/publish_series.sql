-- Every sensor's one-second series, judged by its NaN windows. NaN is compared as text, since
-- isnan misses NaN values that come from a Parquet file.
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
  SELECT id, ws, CAST(sum(v) AS VARCHAR) = 'nan' AS bad FROM members GROUP BY id, ws
)
SELECT id, count(*) AS windows, count(*) FILTER (bad) AS nan_windows,
       make_timestamp(min(ws) FILTER (bad) * 1000) AS first_nan, count(*) FILTER (bad) = 0 AS published
FROM series GROUP BY id
