-- For every one-second window, the latest reading strictly before its start.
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
  SELECT id, t, first(eventTime ORDER BY seq) AS et, first(v ORDER BY seq) AS v, min(seq) AS seq
  FROM rb GROUP BY id, t
), carry AS (
  SELECT g.id, g.ws, l.et, l.v, l.seq FROM grid g ASOF LEFT JOIN latest l ON g.id = l.id AND g.ws > l.t
)
SELECT id, make_timestamp(ws * 1000) AS windowStart, et AS carry_time, v AS carry_data, seq AS carry_seq
FROM carry
