-- Every window with a late member, its value over all readings and over those on time.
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
), a AS (
  SELECT id, seq, v, t, late, t - (((t % 1000) + 1000) % 1000) AS b FROM lr
), fr AS (
  SELECT (max(t) - 60000) - ((((max(t) - 60000) % 1000) + 1000) % 1000) AS f FROM a WHERE NOT late
), grid AS (
  SELECT id, unnest(generate_series(min(b), CASE WHEN bool_and(late) THEN least(max(b), any_value(f) - 1000)
                                                 ELSE any_value(f) - 1000 END, 1000)) AS ws FROM a, fr GROUP BY id
), latest AS (
  SELECT id, t, arg_min(v, seq) AS v, arg_min(late, seq) AS late FROM a GROUP BY id, t
), latest_ok AS (
  SELECT id, t, arg_min(v, seq) AS v FROM a WHERE NOT late GROUP BY id, t
), members AS (
  SELECT g.id, g.ws, a.v, a.late FROM a JOIN grid g ON g.id = a.id AND g.ws = a.b
  UNION ALL
  SELECT g.id, g.ws, l.v, l.late FROM grid g ASOF JOIN latest l ON g.id = l.id AND g.ws > l.t
), old_members AS (
  SELECT g.id, g.ws, a.v FROM a JOIN grid g ON g.id = a.id AND g.ws = a.b WHERE NOT a.late
  UNION ALL
  SELECT g.id, g.ws, l.v FROM grid g ASOF JOIN latest_ok l ON g.id = l.id AND g.ws > l.t
), old AS (
  SELECT id, ws, sum(v) / count(*) AS old_value FROM old_members GROUP BY id, ws
)
SELECT m.id, make_timestamp(m.ws * 1000) AS windowStart, any_value(old.old_value) AS old_value,
       sum(m.v) / count(*) AS new_value
FROM members m LEFT JOIN old ON old.id = m.id AND old.ws = m.ws
GROUP BY m.id, m.ws HAVING bool_or(m.late)
