SELECT year(filed)::INT AS filing_year,
    CASE WHEN landlord_has_lawyer = 1 THEN 'lawyer' WHEN agent = 1 THEN 'agent' ELSE 'none' END
        AS landlord_help,
    tenant_has_lawyer, count(*) AS n_cases, avg(judgment_general) AS eviction_share,
    avg(judgment_dismissal) AS dismissal_share, avg("default") AS default_share,
    avg(sa) AS agreement_share, avg(writ) AS writ_share
FROM ${case_facts}
GROUP BY ALL
