-- The exact lag of every current disclosure, which the percentiles are estimated from.
-- uses: keyed_rows, valid_dates, first_seen
SELECT min(state_name) AS state_name, first_day - min(day) AS lag
FROM keyed_rows LEFT JOIN valid_dates ON text = job_end_date JOIN first_seen USING (upload_key)
WHERE age = 1
GROUP BY api_number, upload_key, first_day HAVING min(day) IS NOT NULL
