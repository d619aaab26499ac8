-- uses: change_events
SELECT * FROM change_events WHERE type_of_diff = 'disclosure removed'
