-- uses: past_events, valid_dates, first_seen
SELECT type_of_diff, floor((day - first_day) / 30)::BIGINT AS age_band,
       count(*) AS n_events, count(DISTINCT upload_key) AS n_uploads
FROM past_events LEFT JOIN valid_dates ON text = new_date LEFT JOIN first_seen USING (upload_key)
GROUP BY ALL
