-- uses: new_entities, update_ledger
SELECT (SELECT count(*) FROM new_entities) AS n_added, max(weekly_report) AS last_report,
       count(*) FILTER (weekly_report IS NULL) AS n_unreported
FROM update_ledger
