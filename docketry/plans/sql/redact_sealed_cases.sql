-- The weekly flat file, in which only the caption and the party lists of sealed cases differ.
WITH sealed AS (
    SELECT case_code FROM ${vanished_cases} ANTI JOIN ${stored_codes} USING (case_code)
    WHERE n_missed >= 1
), parties AS (
    SELECT case_code, row_no, f[6] AS side,
        min(row_no) FILTER (f[3] IS NOT NULL) OVER (PARTITION BY case_code, f[3]) AS first_row
    FROM ${carried_records}
    WHERE table_name = 'case_parties'
), labelled AS (
    SELECT *, if(first_row IS NULL, 'NA',
        'Party ' || dense_rank() OVER (PARTITION BY case_code ORDER BY first_row NULLS LAST)) AS tag
    FROM parties
), lists AS (
    SELECT case_code,
        string_agg(tag, '; ' ORDER BY row_no) FILTER (side = 'Plaintiff') AS plaintiffs,
        string_agg(tag, '; ' ORDER BY row_no) FILTER (side = 'Defendant') AS defendants,
        min('NA') FILTER (side = 'Defendant') AS addresses,
        string_agg(tag, '; ' ORDER BY row_no) FILTER (side = 'Agent') AS agents
    FROM sealed LEFT JOIN labelled USING (case_code)
    GROUP BY case_code
)
SELECT w.case_code, l.case_code IS NOT NULL AS sealed, if(sealed, NULL, case_name) AS case_name,
    date, status, location, if(sealed, plaintiffs, plaintiff_name) AS plaintiff_name,
    if(sealed, defendants, defendant_names) AS defendant_names,
    if(sealed, addresses, defendant_addr) AS defendant_addr,
    if(sealed, agents, agent_name) AS agent_name,
    tenant_lawyer, landlord_lawyer, judgment, "default", writ
FROM ${weekly_refresh} w
LEFT JOIN lists l ON l.case_code = w.case_code
