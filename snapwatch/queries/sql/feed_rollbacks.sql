-- uses: downloads
SELECT a.arrival_id, feed, a.arrival_date,
       min(b.arrival_date) FILTER (b.digest = a.digest) AS first_served,
       max(b.arrival_date) FILTER (b.digest = a.digest) AS last_served
FROM downloads a JOIN downloads b USING (feed)
WHERE b.passes AND b.step < a.step
GROUP BY a.arrival_id, feed, a.arrival_date, a.digest
HAVING first_served IS NOT NULL AND arg_max(b.digest, b.step) <> a.digest
