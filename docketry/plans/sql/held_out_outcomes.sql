-- The cases that eviction_judgment_model scores, with their true label.
SELECT case_code, judgment_general AS label
FROM ${case_facts}
WHERE filed >= '2022-07-01' AND judgment_general + judgment_dismissal > 0
