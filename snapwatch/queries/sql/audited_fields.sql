-- The field lists of each affected well in every audit.
-- uses: audited_cells
SELECT audit, audit_age, api_number,
       string_agg(field || '; ', '' ORDER BY field) AS fields_changed,
       coalesce(string_agg(field || '; ', '' ORDER BY field) FILTER (edited), '') AS fields_edited
FROM (SELECT audit, audit_age, api_number, field, bool_or(side = 'both') AS edited
      FROM audited_cells GROUP BY ALL)
GROUP BY ALL
