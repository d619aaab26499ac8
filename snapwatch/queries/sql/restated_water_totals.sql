-- uses: latest_disclosures
WITH volumes AS (
    SELECT status, if(status = 'removed', was.state_name, now.state_name) AS state_name,
           coalesce(was.volume, 0) AS old_volume, coalesce(now.volume, 0) AS new_volume
    FROM latest_disclosures
)
SELECT state_name, sum(old_volume) AS old_total,
       sum(if(status = 'added', new_volume, 0)) AS added,
       sum(if(status = 'removed', old_volume, 0)) AS removed,
       sum(if(status IN ('added', 'removed'), 0, new_volume - old_volume)) AS revised,
       sum(new_volume) AS new_total
FROM volumes GROUP BY state_name
