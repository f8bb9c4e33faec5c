-- Windows of every valid request: width > 0, end present and not before start,
-- start on the grid of its width. Values follow the batch rule at the request's width.
WITH r AS (
  SELECT DISTINCT id, seq, eventTime, version, CAST(data AS DOUBLE) AS v,
         (epoch_us(eventTime) - (((epoch_us(eventTime) % 1000) + 1000) % 1000)) // 1000 AS t
  FROM readings
  WHERE data IS NOT NULL AND eventTime IS NOT NULL
), q AS (
  SELECT request_id, id, windowSize AS w, epoch_ms(startTime) AS s, epoch_ms(endTime) AS e
  FROM range_requests
  WHERE windowSize > 0 AND endTime IS NOT NULL AND endTime >= startTime
    AND epoch_ms(startTime) % windowSize = 0
), first_b AS (
  SELECT q.request_id, min(r.t - (((r.t % q.w) + q.w) % q.w)) AS fb
  FROM q JOIN r ON r.id = q.id GROUP BY q.request_id
), win AS (
  SELECT q.request_id, q.id, q.w, unnest(generate_series(greatest(q.s, f.fb), q.e, q.w)) AS ws
  FROM q JOIN first_b f USING (request_id)
  WHERE greatest(q.s, f.fb) <= q.e
), latest AS (
  SELECT id, t, arg_min(v, seq) AS v FROM r GROUP BY id, t
), members AS (
  SELECT win.request_id, win.ws, r.v FROM win JOIN r ON r.id = win.id AND r.t >= win.ws AND r.t < win.ws + win.w
  UNION ALL
  SELECT win.request_id, win.ws, l.v FROM win ASOF JOIN latest l ON win.id = l.id AND win.ws > l.t
)
SELECT m.request_id, q.id, make_timestamp(m.ws * 1000) AS windowStart, sum(m.v) / count(*) AS value,
       q.w AS windowSize
FROM members m JOIN q USING (request_id) GROUP BY m.request_id, q.id, m.ws, q.w
