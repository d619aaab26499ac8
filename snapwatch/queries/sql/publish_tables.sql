-- uses: latest_records, new_entities
SELECT * FROM (
    SELECT 'chem_records' AS table_name, 'base' AS kind, count(*) AS n_rows FROM latest_records
    UNION ALL SELECT 'company_lookup', 'lookup', count(*) FROM company_lookup
    UNION ALL SELECT 'cas_lookup', 'lookup', count(*) FROM cas_lookup
    UNION ALL SELECT 'upload_ledger', 'lookup', count(*) FROM upload_ledger
    UNION ALL SELECT 'change_history', 'lookup', count(*) FROM change_history)
WHERE EXISTS (SELECT 1 FROM new_entities)
