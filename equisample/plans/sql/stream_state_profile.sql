-- Open readings and carry per sensor after commit 54000, over readings on time.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL AND version <= 54000
), vmax AS (
  SELECT version, max(t) AS m FROM r GROUP BY version
), prior AS (
  SELECT version, max(m) OVER (ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM vmax
), lr AS (
  SELECT r.*, p.pm, p.pm IS NOT NULL AND r.t < p.pm - 60000 AS late FROM r JOIN prior p USING (version)
), ok AS (
  SELECT id, seq, v, t, eventTime, t - (((t % 1000) + 1000) % 1000) AS b FROM lr WHERE NOT late
), fr AS (
  SELECT (max(t) - 60000) - ((((max(t) - 60000) % 1000) + 1000) % 1000) AS f FROM ok
), carry AS (
  SELECT id, eventTime, v, seq FROM ok, fr WHERE t < f
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC, seq) = 1
)
SELECT ok.id, count(*) FILTER (t >= f) AS pending_readings, count(DISTINCT b) FILTER (t >= f) AS pending_buckets,
       any_value(c.eventTime) AS carry_time, any_value(c.v) AS carry_value, any_value(c.seq) AS carry_seq,
       make_timestamp(greatest(any_value(f), min(b)) * 1000) AS next_window
FROM ok CROSS JOIN fr LEFT JOIN carry c ON c.id = ok.id GROUP BY ok.id
