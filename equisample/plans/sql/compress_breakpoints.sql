-- Runs of equal values per sensor, each as its first reading.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, CAST(data AS DOUBLE) AS v
  FROM readings WHERE data IS NOT NULL AND eventTime IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS n, lag(v) OVER w AS p
  FROM r WINDOW w AS (PARTITION BY id ORDER BY eventTime, seq)
), runs AS (
  SELECT *, sum(CASE WHEN v IS DISTINCT FROM p THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY n) AS run FROM o
)
SELECT id, min(eventTime) AS eventTime, arg_min(v, n) AS data, arg_min(seq, n) AS seq,
       count(*) AS held, max(eventTime) AS held_until
FROM runs GROUP BY id, run
