SELECT row_number() OVER (ORDER BY case_year, id) AS row_no, id,
    nullif(case_code, 'NA') AS case_code, nullif(case_type, 'NA') AS case_type,
    nullif(party, 'NA') AS party, nullif(decision, 'NA') AS decision, nullif(date, 'NA') AS date
FROM judgments
