-- A reading counts in its own window if that is still open when its commit arrives.
-- It can be the carry of each later window that is still open then.
WITH r AS (
  SELECT DISTINCT id, seq, version, CAST(data AS DOUBLE) AS v, CAST(floor(epoch_us(eventTime) / 1000.0) AS BIGINT) AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), prior AS (
  SELECT version, max(max(t)) OVER (ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM r GROUP BY version
), placed AS (
  SELECT r.*, CAST(floor(t / 1000.0) * 1000 AS BIGINT) AS b,
         coalesce(CAST(floor((m - 60000) / 1000.0) * 1000 AS BIGINT), -9000000000000000) AS first_open
  FROM r JOIN prior USING (version)
), own AS (
  SELECT id, b, count(*) AS n, sum(v) AS total FROM placed WHERE b >= first_open GROUP BY id, b
), turns AS (
  SELECT id, greatest(b + 1000, first_open) AS p, max({'t': t, 's': -seq, 'v': v}) AS latest
  FROM placed GROUP BY id, p
), carry AS (
  SELECT id, p, max(latest) OVER (PARTITION BY id ORDER BY p) AS latest FROM turns
), grid AS (
  SELECT id, unnest(generate_series(min(greatest(b, first_open)),
                                    (SELECT CAST(floor((max(t) - 60000) / 1000.0) * 1000 AS BIGINT) FROM r) - 1000,
                                    1000)) AS ws
  FROM placed GROUP BY id
), filled AS (
  SELECT g.id, g.ws, c.latest.v AS carry FROM grid g ASOF LEFT JOIN carry c ON g.id = c.id AND g.ws >= c.p
)
SELECT f.id, CASE WHEN n IS NULL THEN carry WHEN carry IS NULL THEN total / n ELSE (total + carry) / (n + 1) END AS value,
       make_timestamp(ws * 1000) AS windowStart, CAST(1000 AS BIGINT) AS windowSize, 'oracle' AS info
FROM filled f LEFT JOIN own ON own.id = f.id AND own.b = f.ws
