-- Every expected window beside every written one, per written series.
WITH r AS (
  SELECT DISTINCT id, seq, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings WHERE data IS NOT NULL AND eventTime IS NOT NULL
), sizes AS (
  SELECT DISTINCT id, windowSize AS w FROM window_series
  UNION
  SELECT id, 1000 FROM r WHERE id NOT IN (SELECT id FROM window_series)
), rb AS (
  SELECT r.*, w, t - (((t % w) + w) % w) AS b FROM r JOIN sizes USING (id) WHERE w > 0
), bounds AS (
  SELECT id, w, min(b) AS a, max(b) AS z FROM rb GROUP BY id, w
), grid AS (
  SELECT id, w, unnest(generate_series(a, z, w)) AS ws FROM bounds
), latest AS (
  SELECT id, t, arg_min(v, seq) AS v FROM r GROUP BY id, t
), members AS (
  SELECT id, w, b AS ws, v FROM rb
  UNION ALL
  SELECT g.id, g.w, g.ws, l.v FROM grid g ASOF JOIN latest l ON g.id = l.id AND g.ws > l.t
), expected AS (
  SELECT id, w, ws * 1000 AS us, sum(v) / count(*) AS e FROM members GROUP BY id, w, ws
), compared AS (
  SELECT coalesce(e.id, s.id) AS id, coalesce(e.w, s.windowSize) AS w, coalesce(e.us, epoch_us(s.windowStart)) AS us,
         e.id IS NOT NULL AS is_expected, s.id IS NOT NULL AS is_written,
         CASE WHEN e.e::VARCHAR <> 'nan' AND s.value::VARCHAR <> 'nan' THEN abs(e.e - s.value) END AS apart,
         s.value IS NULL OR (e.e::VARCHAR = 'nan') <> (s.value::VARCHAR = 'nan') AS unlike
  FROM expected e FULL JOIN window_series s ON e.id = s.id AND e.w = s.windowSize AND e.us = epoch_us(s.windowStart)
), windows AS (
  SELECT id, w, us, bool_or(is_expected) AS is_expected, bool_or(is_written) AS is_written, max(apart) AS apart,
         bool_or(unlike OR coalesce(apart > 0.000001, false)) AS differs
  FROM compared GROUP BY id, w, us
)
SELECT id, w AS windowSize, count(*) FILTER (is_expected) AS expected, count(*) FILTER (is_expected AND NOT is_written) AS missing,
       count(*) FILTER (is_written AND NOT is_expected) AS unexpected,
       count(*) FILTER (is_written AND is_expected AND differs) AS differing, max(apart) AS largest_difference
FROM windows GROUP BY id, w
