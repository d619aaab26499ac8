-- uses: audited_fields
SELECT api_number, fields_changed, fields_edited FROM audited_fields WHERE audit_age = 1
