-- uses: downloads
WITH screened AS (
    SELECT arrival_id,
           CASE WHEN NOT passes THEN 'rejected'
                WHEN digest = lag(digest) OVER (PARTITION BY feed, passes ORDER BY step)
                THEN 'unchanged' ELSE 'accepted' END AS outcome
    FROM downloads
)
SELECT arrival_id, feed, arrival_date, coalesce(outcome, 'failed') AS status,
       status IN ('accepted', 'unchanged') AND dayofweek(arrival_date) = 6 AS retain
FROM arrival_log LEFT JOIN screened USING (arrival_id)
