-- uses: latest_disclosures, carried_values
SELECT api_number, upload_key,
       CASE status WHEN 'removed' THEN 'left_only' WHEN 'added' THEN 'right_only'
                   ELSE 'both' END AS side,
       operator_name, job_end_date
FROM latest_disclosures
LEFT JOIN (SELECT * FROM carried_values WHERE age = 2) USING (api_number, upload_key)
