-- Each disclosure of the two latest snapshots, with its appearance on each side or null.
-- uses: appearances
SELECT api_number, upload_key, was, now,
       CASE WHEN was IS NULL THEN 'added'
            WHEN now IS NULL THEN 'removed'
            WHEN was.version <> now.version THEN 'changed'
            ELSE 'unchanged' END AS status
FROM (SELECT api_number, upload_key, a AS was FROM appearances a WHERE age = 2)
FULL JOIN (SELECT api_number, upload_key, a AS now FROM appearances a WHERE age = 1)
USING (api_number, upload_key)
