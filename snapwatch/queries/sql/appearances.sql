-- Each disclosure on each date, with sorted lists of its rows and of parts of them.
-- In `cells`, the well is 1st, the upload 2nd and the ingredient key 18th.
-- uses: keyed_rows
SELECT snapshot_date, age, previous_date, next_date, api_number, upload_key,
       count(*) AS n_rows,
       list_sort(list(whole_row)) AS version,
       list_sort(list(to_json(cells[2:])::VARCHAR)) AS without_well,
       list_sort(list(to_json(cells[1:1] || cells[3:17] || cells[19:])::VARCHAR)) AS content,
       list_sort(list_distinct(list(raw_filename))) AS files,
       min(operator_name) AS operator_name,
       min(state_name) AS state_name,
       min(nullif(job_end_date, '')) AS job_end_date,
       first([state_name, county_name]
             ORDER BY state_name NULLS LAST, county_name NULLS LAST) AS place,
       max(CASE WHEN regexp_full_match(total_base_water_volume, '[0-9]{1,15}([.][0-9]{1,2})?')
                THEN TRY_CAST(total_base_water_volume AS DECIMAL(17, 2)) END) AS volume
FROM keyed_rows
GROUP BY snapshot_date, age, previous_date, next_date, api_number, upload_key
