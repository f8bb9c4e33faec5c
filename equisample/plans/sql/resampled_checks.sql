-- Per sensor: NaN values, null values and windows written twice.
WITH per AS (
  SELECT id, windowStart, count(*) AS c, count(*) FILTER (WHERE isnan(value)) AS nn,
         count(*) FILTER (WHERE value IS NULL) AS nu
  FROM window_series GROUP BY id, windowStart
)
SELECT id, sum(c) AS rows, sum(nn) AS nan_values, sum(nu) AS null_values,
       count(*) FILTER (WHERE c > 1) AS repeated_windows,
       sum(nn) = 0 AND sum(nu) = 0 AND count(*) FILTER (WHERE c > 1) = 0 AS ok
FROM per GROUP BY id
