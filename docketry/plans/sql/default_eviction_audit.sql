WITH evictions AS (
    SELECT case_code, c.location, f.max_date AS judged
    FROM ${latest_cases} c
    JOIN ${case_outcomes} o USING (case_code, case_year)
    JOIN ${evidence_flags} e USING (case_code)
    JOIN ${final_judgments} f USING (case_code)
    WHERE o.judgment_general = 1 AND e."default" = 1
), entries AS (
    SELECT case_code AS code, day, missed AS absent,
        if(lower(trim(title, ' ')) = 'service', lower(trim(status, ' ')), NULL) AS service
    FROM ${dated_events}
), dockets AS (
    SELECT case_code, location, judged, min(day) FILTER (service = 'served') AS served,
        min(day) FILTER (absent) AS missed, count(*) FILTER (service = 'unserved') AS n_unserved
    FROM evictions
    LEFT JOIN entries ON code = case_code AND day <= judged
    GROUP BY ALL
)
SELECT case_code, location, judged, served, missed,
    (coalesce(missed, judged) - served)::INT AS notice_days, n_unserved,
    CASE WHEN served IS NULL THEN 'not_served' WHEN notice_days < 7 THEN 'short_notice'
        WHEN n_unserved > 0 THEN 'failed_service' ELSE 'none' END AS finding
FROM dockets
