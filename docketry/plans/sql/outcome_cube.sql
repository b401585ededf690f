SELECT grouping(location, month, case_type)::INT AS level, location, month, case_type,
    count(*) AS n_cases, sum(fa)::BIGINT AS n_first_appearance, sum(sa)::BIGINT AS n_agreement,
    sum("default")::BIGINT AS n_default, sum(judgment_general)::BIGINT AS n_eviction,
    sum(judgment_dismissal)::BIGINT AS n_dismissal, sum(writ)::BIGINT AS n_writ
FROM (SELECT *, date_trunc('month', filed)::DATE AS month FROM ${case_facts})
GROUP BY CUBE (location, month, case_type)
HAVING count(*) > 0
