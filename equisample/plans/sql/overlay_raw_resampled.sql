-- Each reading beside its one-second window's sampled value.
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
  SELECT id, b, count(*) AS n, sum(v) AS total FROM rb GROUP BY id, b
), c AS (
  SELECT o.*, l.v AS carry FROM occ o ASOF LEFT JOIN latest l ON o.id = l.id AND o.b > l.t
)
SELECT rb.seq, rb.id, rb.eventTime, rb.v AS data, make_timestamp(rb.b * 1000) AS windowStart,
       CASE WHEN c.carry IS NULL THEN c.total / c.n ELSE (c.total + c.carry) / (c.n + 1) END AS value
FROM rb JOIN c ON c.id = rb.id AND c.b = rb.b
