-- The cases that days_to_judgment_model scores, with their true duration.
SELECT case_code, (max_date - filed)::INT AS actual_days
FROM ${latest_cases}
JOIN ${final_judgments} USING (case_code)
WHERE filed >= '2022-04-01' AND actual_days BETWEEN 0 AND 730
