SELECT l.case_year, l.id AS lawyer_id, l.case_code, l.party_name, p.party_side,
    l.name AS lawyer_name, l.status
FROM lawyers l
LEFT JOIN case_parties p
    ON l.case_code IS NOT DISTINCT FROM p.case_code AND l.party_name IS NOT DISTINCT FROM p.name
