WITH filings AS (
    SELECT landlord_key, tenant_key, case_code, filed,
        row_number() OVER (pair ORDER BY filed, case_code)::INT AS filing_no,
        (filed - lag(filed) OVER (pair ORDER BY filed, case_code))::INT AS days_since_previous
    FROM ${latest_cases}
    JOIN ${case_landlords} USING (case_code)
    JOIN ${case_tenants} USING (case_code)
    WHERE filed IS NOT NULL
    WINDOW pair AS (PARTITION BY landlord_key, tenant_key)
    QUALIFY count(*) OVER pair > 1
)
SELECT *, (
    SELECT count(*) FROM filings e
    WHERE e.landlord_key = f.landlord_key AND e.tenant_key = f.tenant_key
        AND e.filing_no < f.filing_no AND f.filed - e.filed <= 365) AS n_prior_year
FROM filings f
