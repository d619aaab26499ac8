-- uses: appearances
SELECT api_number, job_end_date, count(*) AS n_disclosures, count(DISTINCT content) AS n_contents,
       min(upload_key) AS first_upload_key
FROM appearances WHERE age = 1 AND job_end_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
