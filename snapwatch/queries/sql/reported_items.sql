-- The items of the audit report, without their wording.
-- uses: file_count_drift, row_diff_summary, cell_diff
SELECT 'file' AS section, NULL::VARCHAR AS api_number, NULL::VARCHAR AS upload_key,
       raw_filename AS field, n_old::VARCHAR AS old_value, n_new::VARCHAR AS new_value
FROM file_count_drift
UNION ALL
SELECT 'counts', api_number, NULL, unnest(['shared', 'old_only', 'new_only']), NULL,
       unnest([n_shared, n_old_only, n_new_only])::VARCHAR
FROM row_diff_summary
UNION ALL
SELECT 'pair', api_number, upload_key, field, old_value, new_value
FROM cell_diff
QUALIFY NOT is_header OR row_number() OVER (
    PARTITION BY api_number, upload_key, field
    ORDER BY ingredient_key NULLS LAST, old_value NULLS LAST, new_value NULLS LAST) = 1
