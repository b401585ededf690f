-- The distinct landlords of each case.
SELECT DISTINCT case_code, name_key AS landlord_key
FROM ${keyed_parties}
WHERE party_side = 'Plaintiff' AND name_key IS NOT NULL AND case_code IS NOT NULL
