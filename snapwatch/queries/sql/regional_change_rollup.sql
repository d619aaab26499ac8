-- uses: latest_disclosures
WITH placed AS (
    SELECT status, coalesce(now.place, was.place)[1] AS state_name,
           coalesce(now.place, was.place)[2] AS county_name
    FROM latest_disclosures
)
SELECT CASE grouping(state_name, county_name) WHEN 0 THEN 'county' WHEN 1 THEN 'state'
            ELSE 'all' END AS level,
       state_name, county_name, count(*) AS n_disclosures,
       count(*) FILTER (status = 'added') AS n_added,
       count(*) FILTER (status = 'removed') AS n_removed,
       count(*) FILTER (status = 'changed') AS n_changed
FROM placed GROUP BY ROLLUP (state_name, county_name)
