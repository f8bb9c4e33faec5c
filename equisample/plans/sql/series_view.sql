-- One sensor's raw rows in time order, null times last, then by seq.
SELECT eventTime, data, seq, version FROM readings
WHERE id = 'central-grid/intertie-01/frequency_hz'
ORDER BY eventTime ASC NULLS LAST, seq ASC
