WITH hearings AS (
    SELECT case_code, min(day) AS hearing_date
    FROM ${dated_events}
    WHERE canceled IS NULL AND day > DATE '2022-12-18'
        AND regexp_matches(title, '(?i)^(hearing|appearance|trial)')
    GROUP BY ALL
), tenants AS (
    SELECT DISTINCT ON (case_code, name_key) case_code, name_key AS tenant_key, name, addr
    FROM ${keyed_parties}
    WHERE party_side = 'Defendant' AND removed IS NULL AND name LIKE '%,%' AND name_key IS NOT NULL
    ORDER BY addr IS NULL, case_year, id
)
SELECT t.*, location, hearing_date
FROM tenants t
JOIN ${latest_cases} USING (case_code)
JOIN hearings USING (case_code)
WHERE NOT EXISTS (
    SELECT 1 FROM lawyers l
    WHERE l.case_code = t.case_code AND l.striked IS NOT TRUE
        AND lower(regexp_replace(l.party_name, '[^\pL\pN]', '', 'g')) = t.tenant_key)
