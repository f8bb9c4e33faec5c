-- Each request's window starts from its start in steps of its width, end excluded.
SELECT request_id, make_timestamp(unnest(range(epoch_us(startTime), epoch_us(endTime), windowSize * 1000))) AS windowStart
FROM range_requests
WHERE windowSize > 0 AND endTime IS NOT NULL AND endTime > startTime
