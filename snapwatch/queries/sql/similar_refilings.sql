-- uses: keyed_rows
WITH last_rows AS (
    SELECT * FROM keyed_rows QUALIFY age = min(age) OVER (PARTITION BY api_number, upload_key)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY api_number, upload_key) AS size
    FROM (SELECT DISTINCT api_number, upload_key, age, cas_number, percent_of_job
          FROM last_rows WHERE cas_number <> '' AND percent_of_job <> '')
)
SELECT a.api_number, a.upload_key, b.api_number AS new_api_number, b.upload_key AS new_upload_key,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a JOIN items b USING (cas_number, percent_of_job)
WHERE a.age > 1 AND b.age = 1
GROUP BY a.api_number, a.upload_key, b.api_number, b.upload_key, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
