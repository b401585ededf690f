-- The true counts that approx_distinct_tenants estimates.
SELECT location, year(filed) AS filing_year, count(DISTINCT case_code) AS n_cases,
    count(DISTINCT tenant_key) AS n_tenants
FROM ${latest_cases}
JOIN ${case_tenants} USING (case_code)
WHERE location IS NOT NULL AND filed IS NOT NULL
GROUP BY CUBE (location, filing_year)
