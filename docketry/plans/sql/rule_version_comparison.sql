WITH versions AS (
    SELECT v.location,
        unnest(['judgment_general', 'judgment_dismissal', 'judgment_creates_lien',
            'oregon_moratorium', 'multnomah_moratorium', 'default']) AS measure,
        unnest([j.judgment_general, j.judgment_dismissal, j.judgment_creates_lien,
            m.oregon_open_ended, m.multnomah_open_ended, coalesce(f.fta, 0)]) AS legacy_value,
        unnest([o.judgment_general, o.judgment_dismissal, o.judgment_creates_lien,
            m.oregon_moratorium, m.multnomah_moratorium, coalesce(e."default", 0)]) AS current_value
    FROM case_overviews v
    JOIN ${moratorium_flags} m USING (case_code, case_year)
    JOIN ${case_outcomes} o USING (case_code, case_year)
    LEFT JOIN ${any_judgment_flags} j USING (case_code)
    LEFT JOIN ${fta_flags} f USING (case_code)
    LEFT JOIN ${evidence_flags} e USING (case_code)
)
SELECT *, count(*) AS n_cases FROM versions GROUP BY ALL
