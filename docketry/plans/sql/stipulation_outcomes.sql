WITH agreements AS (
    SELECT case_code, min(day) AS agreed_on
    FROM ${dated_events}
    WHERE title IN ('Agreement', 'Agreement - Mediation', 'Order - Stipulated')
        AND case_code IS NOT NULL AND day IS NOT NULL
    GROUP BY case_code
)
SELECT a.case_code, agreed_on, count(DISTINCT b.day) AS n_breach_days,
    (min(b.day) - agreed_on)::INT AS days_to_breach,
    bool_or(f.max_date >= agreed_on AND regexp_replace(f.judgment, ' Creates Lien$', '') IN (
        'Judgment - General', 'Amended Judgment - General', 'Judgment - Corrected General'
    )) IS TRUE AS evicted
FROM agreements a
LEFT JOIN ${final_judgments} f ON f.case_code = a.case_code
LEFT JOIN ${dated_events} b ON b.case_code = a.case_code AND b.day >= agreed_on AND b.title IN (
    'Affidavit/Declaration - Non-Compliance', 'Notice - Non-Compliance', 'Hearing - Non Compliance')
GROUP BY a.case_code, agreed_on
