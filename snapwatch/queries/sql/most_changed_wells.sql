-- uses: past_events
SELECT api_number,
       row_number() OVER (ORDER BY count(DISTINCT new_date) DESC, api_number) AS position,
       count(DISTINCT new_date) AS n_audits,
       count(*) FILTER (type_of_diff = 'disclosure removed') AS n_removals,
       count(*) FILTER (type_of_diff = 'changes within disclosure') AS n_edits,
       min(new_date) AS first_audit, max(new_date) AS last_audit
FROM past_events WHERE api_number IS NOT NULL
GROUP BY api_number
QUALIFY position <= 100
