WITH roles AS (
    SELECT l.case_code, l.name_key,
        CASE p.party_side WHEN 'Defendant' THEN 'tenant_lawyer' ELSE 'landlord_lawyer' END AS role
    FROM ${keyed_lawyers} l
    JOIN case_parties p ON p.case_code = l.case_code AND p.name = l.party_name
    WHERE p.party_side IN ('Defendant', 'Plaintiff')
    UNION
    SELECT case_code, name_key, 'agent' FROM ${keyed_parties} WHERE party_side = 'Agent'
)
SELECT role, name_key, count(DISTINCT case_code) AS n_cases,
    count(DISTINCT location) AS n_locations, count(DISTINCT landlord_key) AS n_landlords,
    count(DISTINCT case_code) FILTER (judgment_general = 1) AS n_evictions,
    count(DISTINCT case_code) FILTER (judgment_dismissal = 1) AS n_dismissals
FROM roles
JOIN ${case_facts} USING (case_code)
LEFT JOIN ${case_landlords} USING (case_code)
WHERE name_key IS NOT NULL
GROUP BY ALL
