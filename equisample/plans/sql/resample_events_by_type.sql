-- Hourly values of events per event_type; every row counts; the carry among equal
-- times is the lowest event_id, then the lowest value.
WITH r AS (
  SELECT event_type AS k, event_id, value AS v,
         (epoch_us(ts) - (((epoch_us(ts) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
), rb AS (
  SELECT *, t - (((t % 3600000) + 3600000) % 3600000) AS b FROM r
), grid AS (
  SELECT k, unnest(generate_series(min(b), max(b), 3600000)) AS ws FROM rb GROUP BY k
), latest AS (
  SELECT k, t, first(v ORDER BY event_id, v) AS v FROM rb GROUP BY k, t
), members AS (
  SELECT k, b AS ws, v FROM rb
  UNION ALL
  SELECT g.k, g.ws, l.v FROM grid g ASOF JOIN latest l ON g.k = l.k AND g.ws > l.t
)
SELECT k AS event_type, make_timestamp(ws * 1000) AS windowStart, sum(v) / count(*) AS value
FROM members GROUP BY k, ws
