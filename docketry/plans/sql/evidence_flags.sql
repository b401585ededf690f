SELECT case_code,
    (bool_or(flag = 'judgment_creates_lien') IS TRUE)::INT AS judgment_creates_lien,
    (bool_or(flag = 'fa') IS TRUE)::INT AS fa,
    (bool_or(flag = 'sa') IS TRUE)::INT AS sa,
    (bool_or(flag = 'writ') IS TRUE)::INT AS writ,
    (bool_or(flag = 'default') IS TRUE)::INT AS "default"
FROM (SELECT case_code FROM judgments UNION SELECT case_code FROM case_events)
LEFT JOIN ${evidence_trail} USING (case_code)
WHERE case_code IS NOT NULL
GROUP BY case_code
