-- uses: past_events, valid_dates
SELECT week_ending, type_of_diff, count(*) AS n_events, max(day) AS last_date
FROM past_events JOIN valid_dates ON text = new_date
GROUP BY ALL
