-- Requests that break a validity rule, with the first rule they break.
SELECT request_id, id, startTime, endTime, windowSize,
  CASE WHEN windowSize <= 0 THEN 'window_size_not_positive'
       WHEN endTime IS NULL THEN 'end_time_missing'
       WHEN endTime < startTime THEN 'end_before_start'
       ELSE 'start_off_grid' END AS rule
FROM range_requests
WHERE windowSize <= 0 OR endTime IS NULL OR endTime < startTime OR epoch_ms(startTime) % windowSize <> 0
