-- The weighted edges of the network that filing_network_rank ranks.
WITH helpers AS (
    SELECT case_code, 'agent' AS role, name_key, NULL AS client
    FROM ${keyed_parties} WHERE party_side = 'Agent'
    UNION ALL
    SELECT case_code, 'lawyer', name_key, party_name FROM ${keyed_lawyers}
)
SELECT p.name_key AS landlord_key, h.role, h.name_key, count(DISTINCT p.case_code) AS weight
FROM ${keyed_parties} p
JOIN helpers h ON h.case_code = p.case_code AND (h.role = 'agent' OR h.client = p.name)
WHERE p.party_side = 'Plaintiff' AND p.name_key IS NOT NULL AND h.name_key IS NOT NULL
GROUP BY ALL
