WITH cases AS (
    SELECT tenant_has_lawyer, filed,
        (SELECT min(day) FROM ${dated_judgments} j
            WHERE j.case_code = c.case_code AND day BETWEEN filed AND '2022-12-18') AS decided
    FROM ${case_facts} c
    WHERE filed <= '2022-12-18'
), durations AS (
    SELECT tenant_has_lawyer, (coalesce(decided, DATE '2022-12-18') - filed)::INT AS days,
        count(decided) AS n_decided, count(*) - count(decided) AS n_censored
    FROM cases
    GROUP BY ALL
), risks AS (
    SELECT tenant_has_lawyer, days,
        sum(n_decided + n_censored)
            OVER (PARTITION BY tenant_has_lawyer ORDER BY days DESC)::BIGINT AS n_at_risk,
        n_decided, n_censored
    FROM durations
)
SELECT *,
    product(1 - n_decided / n_at_risk) OVER (PARTITION BY tenant_has_lawyer ORDER BY days)
        AS survival
FROM risks
