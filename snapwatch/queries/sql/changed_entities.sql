-- uses: latest_disclosures
SELECT api_number, upload_key, was.n_rows AS n_old, now.n_rows AS n_new
FROM latest_disclosures WHERE status = 'changed'
