-- uses: carried_values, shared_rows, audited_fields
SELECT api_number, upload_key, next_date::VARCHAR AS new_date, 'disclosure removed' AS type_of_diff,
       '' AS fields_changed, operator_name, job_end_date AS orig_date
FROM carried_values a
WHERE age > 1 AND NOT EXISTS (
    SELECT 1 FROM carried_values b
    WHERE b.api_number = a.api_number AND b.upload_key = a.upload_key AND b.age = a.age - 1)
UNION ALL
SELECT api_number, upload_key, audit::VARCHAR, 'changes within disclosure', fields_changed,
       operator_name, job_end_date
FROM shared_rows JOIN audited_fields USING (audit, api_number)
WHERE unmatched
QUALIFY row_number() OVER (
    PARTITION BY audit, api_number
    ORDER BY upload_key, is_new, ingredient_key NULLS LAST, operator_name NULLS LAST,
             job_end_date NULLS LAST) = 1
