-- Readings more than 60 s behind the largest time of all earlier commits.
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
)
SELECT id, eventTime, v AS data, seq, version, pm - t AS behind_ms FROM lr WHERE late
