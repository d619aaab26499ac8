-- uses: keyed_rows
SELECT ${data_columns}, raw_filename, snapshot_date AS last_seen, next_date AS removed_on
FROM keyed_rows
QUALIFY age > 1 AND age = min(age) OVER (PARTITION BY api_number, upload_key)
