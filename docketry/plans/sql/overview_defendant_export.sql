SELECT case_code, replace(style, chr(10), ' ') AS style, case_type, date, url, status, location,
    case_year, defendant_names, defendant_addr
FROM case_overviews
FULL JOIN (SELECT * FROM ${case_party_lists} WHERE defendant_names IS NOT NULL) USING (case_code)
