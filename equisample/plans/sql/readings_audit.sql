-- Per stored sensor id: rows, missing and NaN readings, missing times, replays,
-- distinct usable writes and their time range.
SELECT id, count(*) AS rows,
  count(*) FILTER (WHERE data IS NULL) AS null_data,
  count(*) FILTER (WHERE isnan(data)) AS nan_data,
  count(*) FILTER (WHERE eventTime IS NULL) AS null_time,
  count(*) - count(DISTINCT seq) AS repeated_rows,
  count(DISTINCT seq) FILTER (WHERE data IS NOT NULL AND eventTime IS NOT NULL) AS readings,
  min(eventTime) FILTER (WHERE data IS NOT NULL AND eventTime IS NOT NULL) AS first_time,
  max(eventTime) FILTER (WHERE data IS NOT NULL AND eventTime IS NOT NULL) AS last_time
FROM readings GROUP BY id
