SELECT row_number() OVER (ORDER BY filed, case_code, case_year) AS position,
    case_code, case_year, filed, style, case_type, status
FROM ${dated_overviews}
WHERE case_code LIKE '22LT%' AND location = 'Multnomah'
    AND filed BETWEEN '2022-01-01' AND '2022-12-30'
