-- The operator and job end that a disclosure's removal would be labelled with on each date.
-- uses: keyed_rows
SELECT age, next_date, api_number, upload_key,
       first(operator_name ORDER BY ingredient_key NULLS LAST, operator_name)
           FILTER (operator_name IS NOT NULL) AS operator_name,
       first(job_end_date ORDER BY ingredient_key NULLS LAST, job_end_date)
           FILTER (job_end_date IS NOT NULL) AS job_end_date
FROM keyed_rows
GROUP BY age, next_date, api_number, upload_key
