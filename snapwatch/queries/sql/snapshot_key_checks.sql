-- uses: dated_rows, keyed_rows
WITH ambiguous AS (
    SELECT snapshot_date FROM keyed_rows WHERE ingredient_key IS NOT NULL
    GROUP BY snapshot_date, api_number, upload_key, ingredient_key
    HAVING count(DISTINCT whole_row) > 1
), shared AS (
    SELECT snapshot_date FROM keyed_rows
    GROUP BY snapshot_date, upload_key HAVING count(DISTINCT api_number) > 1
)
SELECT snapshot_date, count(*) AS n_rows,
       count(*) FILTER (api_number IS NULL OR upload_key IS NULL) AS n_keyless,
       count(*) FILTER (ingredient_key IS NULL) AS n_null_row_keys,
       count(*) - count(DISTINCT whole_row) AS n_extra_copies,
       (SELECT count(*) FROM ambiguous WHERE snapshot_date = r.snapshot_date) AS n_ambiguous_keys,
       (SELECT count(*) FROM shared WHERE snapshot_date = r.snapshot_date) AS n_shared_uploads
FROM dated_rows r GROUP BY snapshot_date
