SELECT case_code, c.location, c.case_year, count(DISTINCT f.path) AS n_documents,
    count(*) OVER stratum AS n_stratum, n_stratum / least(n_stratum, 20) AS weight
FROM ${latest_cases} c
JOIN case_files f USING (case_code)
WHERE f.path IS NOT NULL
GROUP BY case_code, c.location, c.case_year
WINDOW stratum AS (PARTITION BY c.location, c.case_year)
QUALIFY row_number() OVER (stratum ORDER BY sha256(case_code)) <= 20
