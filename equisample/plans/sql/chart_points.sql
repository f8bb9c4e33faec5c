-- Readings that come first in one of four orders within their chart column.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, CAST(data AS DOUBLE) AS v, data::VARCHAR = 'nan' AS nan,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings WHERE data IS NOT NULL AND eventTime IS NOT NULL
), c AS (
  SELECT *, (t - min(t) OVER s) * 600 // (max(t) OVER s - min(t) OVER s + 1) AS chart_column
  FROM r WINDOW s AS (PARTITION BY id)
)
SELECT id, seq, eventTime, v AS data, chart_column FROM c
QUALIFY row_number() OVER (PARTITION BY id, chart_column ORDER BY t, seq) = 1
     OR row_number() OVER (PARTITION BY id, chart_column ORDER BY t DESC, seq) = 1
     OR (NOT nan AND row_number() OVER (PARTITION BY id, chart_column ORDER BY nan, v, t, seq) = 1)
     OR (NOT nan AND row_number() OVER (PARTITION BY id, chart_column ORDER BY nan, v DESC, t, seq) = 1)
