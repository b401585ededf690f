WITH counts AS (
    SELECT grouping(location) AS is_total,
        CASE WHEN grouping(location) = 1 THEN 'Oregon' ELSE location END AS place,
        count(*) AS filings,
        count(*) FILTER (judgment_dismissal = 1) AS dismissals,
        count(*) FILTER (judgment_general = 1) AS judgments_to_evict,
        CASE WHEN count(status) = count(*) THEN count(*) FILTER (open = 1) END AS open_cases,
        count(landlord_lawyer) AS landlord_has_lawyer,
        count(tenant_lawyer) AS tenant_has_lawyer
    FROM ${flat_file}
    WHERE date >= '2022-01-01'
    GROUP BY ROLLUP (location)
)
SELECT row_number() OVER (ORDER BY is_total, place NULLS LAST, geoid)::INT AS position,
    place AS location,
    counts.* EXCLUDE (is_total, place),
    allpov AS poverty_rate, rentruntsp AS percent_renter_units, rentrunts AS renter_units,
    poc AS percent_poc, 100 * filings / nullif(rentrunts, 0) AS filing_rate
FROM counts
LEFT JOIN census ON nam = place
