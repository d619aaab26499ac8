-- uses: refilings, appearances
WITH RECURSIVE links AS (
    SELECT *, (SELECT min(snapshot_date) FROM refilings b
               WHERE b.api_number = a.api_number AND b.upload_key = a.new_upload_key
                 AND b.snapshot_date > a.snapshot_date) AS next_on
    FROM refilings a
), walk AS (
    SELECT api_number, upload_key, snapshot_date AS refiled_on, new_upload_key AS final_upload_key,
           1::BIGINT AS n_hops, next_on
    FROM links
    UNION ALL
    SELECT w.api_number, w.upload_key, w.refiled_on, l.new_upload_key, w.n_hops + 1, l.next_on
    FROM walk w JOIN links l
      ON l.api_number = w.api_number AND l.upload_key = w.final_upload_key
     AND l.snapshot_date = w.next_on
)
SELECT * EXCLUDE (next_on),
       EXISTS (SELECT 1 FROM appearances a
               WHERE age = 1 AND a.api_number = walk.api_number
                 AND a.upload_key = walk.final_upload_key) AS is_current
FROM walk WHERE next_on IS NULL
