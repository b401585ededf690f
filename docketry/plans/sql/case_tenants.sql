-- The distinct tenants of each case, without placeholders.
SELECT DISTINCT case_code, name_key AS tenant_key
FROM ${keyed_parties}
WHERE party_side = 'Defendant' AND name LIKE '%,%' AND name_key IS NOT NULL
    AND case_code IS NOT NULL
