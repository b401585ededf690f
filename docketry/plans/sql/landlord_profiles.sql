-- The figures on which landlord_segments clusters.
SELECT landlord_key, count(*) AS n_cases, avg(landlord_has_lawyer) AS lawyer_share,
    avg(agent) AS agent_share, avg(judgment_general) AS eviction_share,
    avg(judgment_dismissal) AS dismissal_share
FROM ${case_facts}
JOIN ${case_landlords} USING (case_code)
GROUP BY landlord_key
HAVING n_cases >= 3
