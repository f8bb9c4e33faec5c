-- Each window labelled by its midpoint, in microseconds.
SELECT id, windowStart, windowSize, make_timestamp(epoch_us(windowStart) + windowSize * 500) AS midpoint, value
FROM window_series
