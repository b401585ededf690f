WITH cases AS (
    SELECT *, year(filed)::INT AS filing_year, date_trunc('month', filed)::DATE AS month
    FROM ${case_facts}
    LEFT JOIN ${case_zips} USING (case_code)
), by_zip AS (
    SELECT *, count(*) OVER (PARTITION BY location, zip, month) AS n0 FROM cases
), by_month AS (
    SELECT *, count(*) FILTER (n0 < 5) OVER (PARTITION BY location, month) AS n1 FROM by_zip
), by_court AS (
    SELECT *, count(*) FILTER (greatest(n0, n1) < 5) OVER (PARTITION BY location, filing_year) AS n2
    FROM by_month
), by_year AS (
    SELECT *, count(*) FILTER (greatest(n0, n1, n2) < 5) OVER (PARTITION BY filing_year) AS n3
    FROM by_court
), levelled AS (
    SELECT *, (list_position([n0 >= 5, n1 >= 5, n2 >= 5, n3 >= 5], true) - 1)::INT AS level
    FROM by_year
)
SELECT level, CASE WHEN level < 3 THEN location END AS location,
    CASE WHEN level < 1 THEN zip END AS zip, filing_year, CASE WHEN level < 2 THEN month END AS month,
    [n0, n1, n2, n3][level + 1] AS group_size, landlord_has_lawyer, tenant_has_lawyer,
    judgment_general, judgment_dismissal, "default", sa, writ
FROM levelled
WHERE level >= 0
