-- uses: keyed_rows, past_events
SELECT api_number, upload_key,
       (SELECT min(date_added) FROM upload_ledger WHERE upload_key = d.upload_key) AS date_added,
       (SELECT count(*) FROM past_events WHERE upload_key = d.upload_key) AS n_events,
       EXISTS (SELECT 1 FROM past_events
               WHERE upload_key = d.upload_key
                 AND type_of_diff = 'disclosure removed') AS was_removed,
       (SELECT max(new_date) FROM past_events WHERE upload_key = d.upload_key) AS last_event,
       (SELECT count(*) FROM past_events WHERE api_number = d.api_number) AS n_well_events
FROM (SELECT DISTINCT api_number, upload_key FROM keyed_rows WHERE age = 1) d
