-- uses: keyed_rows, latest_disclosures
SELECT ${data_columns}, raw_filename, snapshot_date AS loaded_on
FROM keyed_rows JOIN latest_disclosures USING (api_number, upload_key)
WHERE age = if(status = 'unchanged', 2, 1)
