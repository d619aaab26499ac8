-- uses: plain_edits
SELECT snapshot_date, field, old_value, new_value,
       count(DISTINCT (api_number, upload_key)) AS n_disclosures,
       count(DISTINCT api_number) AS n_wells, count(*) AS n_cells
FROM plain_edits GROUP BY ALL HAVING n_disclosures >= 3
