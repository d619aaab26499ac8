-- uses: latest_disclosures
SELECT a.api_number, upload_key, min(b.api_number) AS new_api_number, count(*) AS n_candidates,
       arg_min(a.was.without_well = b.now.without_well, b.api_number) AS same_content
FROM latest_disclosures a JOIN latest_disclosures b USING (upload_key)
WHERE a.status = 'removed' AND b.status = 'added'
GROUP BY ALL
