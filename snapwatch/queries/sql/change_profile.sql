-- uses: latest_disclosures, cell_diff
SELECT api_number, upload_key, ${header_flags}, ${detail_counts}
FROM latest_disclosures LEFT JOIN cell_diff USING (api_number, upload_key)
WHERE status IN ('changed', 'unchanged')
GROUP BY api_number, upload_key
