-- uses: valid_dates
WITH entries AS (
    SELECT * FROM upload_ledger JOIN valid_dates ON text = date_added
    WHERE upload_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upload_key ORDER BY day, num_records NULLS LAST) = 1
)
SELECT week_ending, count(*) AS n_uploads, coalesce(sum(num_records), 0)::BIGINT AS n_records,
       (sum(count(*)) OVER (ORDER BY week_ending))::BIGINT AS total_uploads
FROM entries GROUP BY week_ending
