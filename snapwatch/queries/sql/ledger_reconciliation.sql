-- uses: latest_records
WITH entries AS (
    SELECT *, true AS registered FROM upload_ledger
    QUALIFY row_number() OVER (
        PARTITION BY upload_key ORDER BY date_added NULLS LAST, num_records NULLS LAST) = 1
), counted AS (
    SELECT upload_key, count(bg_cas) AS current_records FROM latest_records GROUP BY upload_key
)
SELECT upload_key,
       CASE WHEN registered IS NULL THEN 'unregistered'
            WHEN current_records IS NULL THEN 'gone'
            WHEN num_records = current_records THEN 'same' ELSE 'recounted' END AS status,
       date_added, num_records AS ledger_records, current_records
FROM entries FULL JOIN counted USING (upload_key)
WHERE upload_key IS NOT NULL
