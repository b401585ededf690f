WITH awards AS (
    SELECT DISTINCT case_code, day, try_cast(
        replace(regexp_extract(decision, '\$(\d+(,\d{3})*(\.\d\d)?)', 1), ',', '') AS DECIMAL(38, 2)
    ) AS amount
    FROM ${dated_judgments}
    WHERE NOT undone
)
SELECT location, year(day)::INT AS judgment_year, count(*) AS n_awards,
    count(DISTINCT case_code) AS n_cases, sum(amount) AS total_amount,
    list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount, max(amount) AS max_amount
FROM awards
JOIN ${latest_cases} USING (case_code)
WHERE amount < 1000000000000
GROUP BY location, year(day)
