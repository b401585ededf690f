SELECT case_code, case_year, filed AS date, date_trunc('month', filed)::DATE AS month,
    (filed BETWEEN '2020-03-22' AND '2021-06-30')::INT AS oregon_moratorium,
    (filed BETWEEN '2020-03-17' AND '2021-02-01' AND location = 'Multnomah')::INT
        AS multnomah_moratorium,
    (filed >= '2020-03-22')::INT AS oregon_open_ended,
    (filed >= '2020-03-17' AND location = 'Multnomah')::INT AS multnomah_open_ended
FROM ${dated_overviews}
