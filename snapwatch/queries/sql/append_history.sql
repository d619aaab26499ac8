-- uses: change_events
SELECT * FROM change_history
UNION ALL
(SELECT * FROM change_events EXCEPT SELECT * FROM change_history)
