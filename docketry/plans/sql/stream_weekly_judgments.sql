SELECT o.location, j.day - dayofweek(j.day)::INT AS week,
    coalesce(j.case_type, 'NA') AS judgment_type, count(*) AS n
FROM ${dated_judgments} j
LEFT JOIN case_overviews o USING (case_code)
WHERE j.day >= '2022-01-01'
GROUP BY ALL
