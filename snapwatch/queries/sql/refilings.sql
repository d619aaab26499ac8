-- Every removal whose content was added under another upload key on the same date.
-- uses: transitions
SELECT snapshot_date, a.api_number, a.upload_key, min(b.upload_key) AS new_upload_key,
       count(*) AS n_candidates, a.n_old AS n_rows
FROM transitions a JOIN transitions b USING (snapshot_date, content)
WHERE a.status = 'removed' AND b.status = 'added'
GROUP BY ALL
