SELECT case_code, filed, count(e.id) AS n_events,
    min(day) FILTER (title ILIKE 'hearing%' AND canceled IS NULL) AS first_hearing,
    max_date AS final_judgment,
    min(day) FILTER (title ILIKE 'writ -%') AS first_writ,
    max(day) AS last_activity,
    (first_hearing - filed)::INT AS days_to_hearing,
    (max_date - filed)::INT AS days_to_judgment,
    (first_writ - filed)::INT AS days_to_writ
FROM ${latest_cases}
LEFT JOIN ${final_judgments} USING (case_code)
LEFT JOIN ${dated_events} e USING (case_code)
GROUP BY case_code, filed, max_date
