-- uses: past_events
SELECT DISTINCT api_number, upload_key, new_date, type_of_diff,
       coalesce(array_to_string([name || '; ' FOR name IN fields], ''), '') AS fields_changed,
       operator_name, orig_date
FROM past_events
