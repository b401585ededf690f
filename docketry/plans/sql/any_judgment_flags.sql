WITH kinds AS (
    SELECT case_code,
        regexp_extract(case_type, '^(?:Amended )?Judgment - (.*)$', 1) AS kind,
        regexp_extract(kind, '^(.*) Creates Lien$', 1) AS lien,
        case_type LIKE 'Amended %' AS amended
    FROM judgments
    WHERE case_code IS NOT NULL
)
SELECT case_code,
    bool_or((kind IN ('General', 'Corrected General', 'General Creates Lien')
        OR kind = 'Corrected General Creates Lien' AND NOT amended) IS TRUE)::INT
        AS judgment_general,
    bool_or((lien IN (
            'General', 'Supplemental', 'Limited', 'Corrected General', 'Corrected Supplemental')
        OR lien IN ('General Dismissal', 'Limited Dismissal') AND NOT amended
        OR lien = 'Corrected Limited' AND amended) IS TRUE)::INT AS judgment_creates_lien,
    bool_or((kind = 'General Dismissal' OR kind = 'Limited Dismissal' AND NOT amended) IS TRUE)::INT
        AS judgment_dismissal
FROM kinds
GROUP BY case_code
