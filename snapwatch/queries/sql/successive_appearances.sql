-- Each appearance of a disclosure beside the one before it.
-- uses: appearances
SELECT *, lag(version) OVER life AS last_version, lag(snapshot_date) OVER life AS last_date,
       lag(age) OVER life AS last_age
FROM appearances
WINDOW life AS (PARTITION BY api_number, upload_key ORDER BY snapshot_date)
