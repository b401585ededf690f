WITH counts AS (
    SELECT location, landlord_key, count(*) AS n_cases, sum(judgment_general)::BIGINT AS n_evictions
    FROM ${case_facts} JOIN ${case_landlords} USING (case_code)
    WHERE location IS NOT NULL
    GROUP BY ALL
)
SELECT location,
    row_number() OVER (PARTITION BY location ORDER BY n_cases DESC, landlord_key)::INT AS position,
    landlord_key, n_cases, n_evictions,
    n_cases / (SELECT count(*) FROM ${latest_cases} c WHERE c.location = counts.location) AS share
FROM counts
QUALIFY position <= 10
