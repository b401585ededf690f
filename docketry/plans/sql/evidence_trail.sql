WITH tested AS (
    SELECT case_code, unnest(['judgment', 'judgment_creates_lien', 'sa', 'default']) AS flag,
        'judgments' AS table_name, case_year, id, date, case_type AS entry, decision AS detail,
        unnest([
            day = max_date AND NOT undone AND (case_type ILIKE '%supplemental%') IS NOT TRUE,
            case_type ILIKE '%lien%' AND (decision ILIKE '%vacated%') IS NOT TRUE,
            decision ILIKE '%stip%',
            decision ILIKE '%fta%' OR decision ILIKE '%default%'
        ]) AS passed
    FROM ${dated_judgments}
    LEFT JOIN ${final_judgments} USING (case_code)
    UNION ALL
    SELECT case_code, unnest(['fa', 'sa', 'writ', 'default']),
        'case_events', case_year, id, date, title, result,
        unnest([
            day < '2022-09-09' AND title IN (
                'Hearing - Landlord/Tenant', 'Hearing - Initial Appearance', 'Hearing',
                'Appearance'),
            title IN (
                'Affidavit/Declaration - Non-Compliance', 'Agreement', 'Agreement - Mediation',
                'Hearing - Mediation', 'Hearing - Non Compliance', 'Notice - Non-Compliance',
                'Order - Stipulated'),
            title ILIKE '%writ%',
            missed
        ])
    FROM ${dated_events}
)
SELECT * EXCLUDE (passed) FROM tested WHERE passed AND case_code IS NOT NULL
