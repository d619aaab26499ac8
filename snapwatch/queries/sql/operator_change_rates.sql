-- uses: latest_disclosures
WITH named AS (
    SELECT status,
           coalesce((SELECT min(company) FROM company_lookup WHERE raw_name = was.operator_name),
                    was.operator_name) AS company
    FROM latest_disclosures WHERE status <> 'added'
)
SELECT company, count(*) AS n_disclosures, count(*) FILTER (status = 'removed') AS n_removed,
       count(*) FILTER (status = 'changed') AS n_changed,
       count(*) FILTER (status <> 'unchanged') / count(*) AS change_rate
FROM named GROUP BY company
