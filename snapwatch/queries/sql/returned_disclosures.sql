-- uses: successive_appearances
SELECT api_number, upload_key, snapshot_date AS returned_on, last_date AS last_seen,
       last_age - age - 1 AS n_missed, version <> last_version AS altered
FROM successive_appearances WHERE last_age - age > 1
