-- One row per sensor and window: numbers first, then the earliest call, smallest width, info and value.
SELECT id, value, windowStart, windowSize, info FROM (
  SELECT *, row_number() OVER (PARTITION BY id, windowStart ORDER BY
    CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
    CASE WHEN regexp_matches(info, '^[0-9]{1,18}([^0-9]|$)') THEN CAST(regexp_extract(info, '^[0-9]{1,18}') AS BIGINT) END NULLS LAST,
    windowSize, info, value NULLS LAST) AS place
  FROM window_series) WHERE place = 1
