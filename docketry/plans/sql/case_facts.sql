-- One row per case with the flags of its flat file row.
SELECT c.case_code, c.location, c.case_type, c.filed, o.judgment_general, o.judgment_dismissal,
    (l.landlord_lawyer IS NOT NULL)::INT AS landlord_has_lawyer,
    (l.tenant_lawyer IS NOT NULL)::INT AS tenant_has_lawyer,
    (p.agent_name IS NOT NULL)::INT AS agent,
    coalesce(e.fa, 0) AS fa, coalesce(e.sa, 0) AS sa,
    coalesce(e.writ, 0) AS writ, coalesce(e."default", 0) AS "default"
FROM ${latest_cases} c
JOIN ${case_outcomes} o USING (case_code, case_year)
LEFT JOIN ${case_lawyer_lists} l USING (case_code)
LEFT JOIN ${case_party_lists} p USING (case_code)
LEFT JOIN ${evidence_flags} e USING (case_code)
