SELECT record_id, snapshot_date, case_code, target, outcome
FROM ${routed_records}
WHERE outcome <> 'stored'
