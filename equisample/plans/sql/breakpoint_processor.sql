-- Windows below the final frontier from each sensor's first non-late bucket,
-- values by the batch rule over non-late readings.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), vmax AS (
  SELECT version, max(t) AS m FROM r GROUP BY version
), prior AS (
  SELECT version, max(m) OVER (ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM vmax
), lr AS (
  SELECT r.*, p.pm, p.pm IS NOT NULL AND r.t < p.pm - 60000 AS late FROM r JOIN prior p USING (version)
), ok AS (
  SELECT id, seq, v, t, t - (((t % 1000) + 1000) % 1000) AS b FROM lr WHERE NOT late
), fr AS (
  SELECT (max(t) - 60000) - ((((max(t) - 60000) % 1000) + 1000) % 1000) AS f FROM ok
), latest AS (
  SELECT id, t, arg_min(v, seq) AS v FROM ok GROUP BY id, t
), grid AS (
  SELECT id, unnest(generate_series(min(b), (SELECT f FROM fr) - 1000, 1000)) AS ws FROM ok GROUP BY id
), members AS (
  SELECT ok.id, ok.b AS ws, ok.v FROM ok JOIN grid g ON g.id = ok.id AND g.ws = ok.b
  UNION ALL
  SELECT g.id, g.ws, l.v FROM grid g ASOF JOIN latest l ON g.id = l.id AND g.ws > l.t
)
SELECT id, sum(v) / count(*) AS value, make_timestamp(ws * 1000) AS windowStart,
       CAST(1000 AS BIGINT) AS windowSize, 'oracle' AS info
FROM members GROUP BY id, ws
