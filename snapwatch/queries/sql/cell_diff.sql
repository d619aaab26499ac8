-- uses: audited_cells
SELECT * EXCLUDE (audit, audit_age) FROM audited_cells WHERE audit_age = 1
