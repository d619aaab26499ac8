-- uses: dated_rows
WITH unlisted AS (
    SELECT age, upload_key, 'cas_number' AS field, cas_number AS raw_value
    FROM dated_rows ANTI JOIN cas_lookup USING (cas_number)
    UNION ALL
    SELECT age, upload_key, 'operator_name', operator_name
    FROM dated_rows ANTI JOIN company_lookup ON raw_name = operator_name
    UNION ALL
    SELECT age, upload_key, 'supplier_name', supplier_name
    FROM dated_rows ANTI JOIN company_lookup ON raw_name = supplier_name
)
SELECT field, raw_value, count(*) FILTER (age = 1) AS n_rows,
       count(DISTINCT upload_key) FILTER (age = 1) AS n_uploads, NOT bool_or(age = 2) AS is_new
FROM unlisted WHERE raw_value <> ''
GROUP BY ALL HAVING bool_or(age = 1)
