-- Each disclosure on each date on which it is present or has just left.
-- uses: appearances
SELECT coalesce(b.snapshot_date, a.next_date) AS snapshot_date,
       coalesce(b.api_number, a.api_number) AS api_number,
       coalesce(b.upload_key, a.upload_key) AS upload_key,
       CASE WHEN a.age IS NULL THEN 'added' WHEN b.age IS NULL THEN 'removed'
            WHEN a.version <> b.version THEN 'edited' ELSE 'unchanged' END AS status,
       coalesce(a.n_rows, 0) AS n_old, coalesce(b.n_rows, 0) AS n_new,
       a.files <> b.files AS shifted, coalesce(b.content, a.content) AS content,
       a.volume AS old_volume, b.volume AS new_volume
FROM (SELECT * FROM appearances WHERE age > 1) a
FULL JOIN appearances b
  ON a.api_number = b.api_number AND a.upload_key = b.upload_key AND a.next_date = b.snapshot_date
