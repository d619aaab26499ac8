SELECT upload_key, count(bg_cas) AS num_records, snapshot_date::VARCHAR AS date_added
FROM chem_records ANTI JOIN upload_ledger USING (upload_key)
WHERE upload_key IS NOT NULL
GROUP BY upload_key, snapshot_date
QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY upload_key)
