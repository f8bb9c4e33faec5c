-- Windows written more than once, with copies and distinct non-null values.
SELECT id, windowStart, count(*) AS copies, count(DISTINCT value) AS distinct_values
FROM window_series GROUP BY id, windowStart HAVING count(*) > 1
