-- uses: transitions
SELECT snapshot_date, api_number, upload_key,
       if(status = 'added' AND row_number() OVER life > 1, 'returned', status) AS change,
       n_old, n_new
FROM transitions WHERE status <> 'unchanged'
WINDOW life AS (PARTITION BY api_number, upload_key ORDER BY snapshot_date)
