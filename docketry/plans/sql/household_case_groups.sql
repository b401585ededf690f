WITH RECURSIVE tenants AS (
    SELECT DISTINCT case_code, name_key, addr_key, landlord_key
    FROM ${keyed_parties}
    LEFT JOIN ${case_landlords} USING (case_code)
    WHERE party_side = 'Defendant' AND name LIKE '%,%'
), links AS (
    SELECT DISTINCT a.case_code AS one, b.case_code AS other
    FROM tenants a JOIN tenants b USING (name_key)
    WHERE a.addr_key = b.addr_key OR a.landlord_key = b.landlord_key
), reached (origin, case_code) AS (
    SELECT case_code, case_code FROM case_parties WHERE case_code IS NOT NULL
    UNION
    SELECT origin, other FROM reached JOIN links ON one = case_code WHERE origin < other
)
SELECT case_code, min(origin) AS group_code, count(*) OVER (PARTITION BY min(origin)) AS n_cases
FROM reached
GROUP BY case_code
