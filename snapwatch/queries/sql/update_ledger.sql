-- uses: new_entities
SELECT * FROM upload_ledger
UNION ALL
SELECT upload_key, date_added, num_records, NULL FROM new_entities
