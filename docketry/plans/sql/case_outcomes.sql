WITH labelled AS (
    SELECT case_code, o.case_year, o.status,
        CASE WHEN f.judgment LIKE '%;%' THEN 'MULTIPLE'
            ELSE coalesce(f.judgment, 'No Judgment') END AS judgment,
        coalesce(e.judgment_creates_lien, 0) AS lien
    FROM case_overviews o
    FULL JOIN ${case_party_lists} p USING (case_code)
    LEFT JOIN ${final_judgments} f USING (case_code)
    LEFT JOIN ${evidence_flags} e USING (case_code)
)
SELECT case_code, case_year, status, judgment,
    (regexp_replace(judgment, ' Creates Lien$', '') IN (
        'Judgment - General', 'Amended Judgment - General', 'Judgment - Corrected General'
    ))::INT AS judgment_general,
    contains(judgment, 'Dismissal')::INT AS judgment_dismissal,
    lien AS judgment_creates_lien,
    (status = 'Open')::INT AS open,
    (regexp_matches(status, 'Appeal|Arbitration|Reinstated|Stayed|Closed') IS TRUE
        AND judgment_general + judgment_dismissal + lien = 0)::INT AS pending,
    (status = 'Closed' AND pending = 0)::INT AS closed
FROM labelled
