-- uses: latest_disclosures, appearances, keyed_rows
WITH jobs AS (
    SELECT age, api_number, upload_key,
           min(nullif(job_end_date, '')) AS job_end_date,
           min(nullif(operator_name, '')) AS operator_name,
           min(nullif(well_name, '')) AS well_name
    FROM keyed_rows GROUP BY ALL
), superseded AS (
    SELECT was.api_number, was.upload_key
    FROM jobs was JOIN jobs now ON was.api_number = now.api_number AND was.job_end_date = now.job_end_date
    WHERE was.age = 2 AND now.age = 1 AND was.api_number <> ''
      AND (was.api_number <> '00000000000000'
           OR (was.operator_name = now.operator_name AND was.well_name = now.well_name))
), standing AS (SELECT * FROM appearances WHERE age = 1)
SELECT api_number, upload_key,
       CASE WHEN EXISTS (SELECT 1 FROM standing s
                         WHERE s.upload_key = d.upload_key AND s.upload_key <> '') THEN 'moved'
            WHEN EXISTS (SELECT 1 FROM standing s WHERE s.content = d.was.content) THEN 'refiled'
            WHEN EXISTS (SELECT 1 FROM superseded s
                         WHERE s.api_number = d.api_number
                           AND s.upload_key = d.upload_key) THEN 'superseded'
            ELSE 'unexplained' END AS reason
FROM latest_disclosures d WHERE status = 'removed'
