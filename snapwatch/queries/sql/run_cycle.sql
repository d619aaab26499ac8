-- uses: reporting_backlog, change_events, append_history
SELECT (SELECT max(snapshot_date) FROM snapshot_rows) AS run_date,
       n_added, n_added > 0 AS published,
       (SELECT count(*) FROM change_events) AS n_events,
       (SELECT count(*) FROM append_history) AS n_history,
       last_report, n_unreported
FROM reporting_backlog
