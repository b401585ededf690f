-- Each case's ZIP code, that of its first defendant with one.
SELECT DISTINCT ON (case_code) case_code, regexp_extract(addr, ' (\d{5})(-\d{4})? *$', 1) AS zip
FROM case_parties
WHERE party_side = 'Defendant' AND zip <> ''
ORDER BY case_year, id
