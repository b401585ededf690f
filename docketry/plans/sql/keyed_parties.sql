-- Every party with the keys of its name and address.
SELECT *,
    nullif(lower(regexp_replace(name, '[^\pL\pN]', '', 'g')), '') AS name_key,
    nullif(lower(regexp_replace(addr, '[^\pL\pN]', '', 'g')), '') AS addr_key
FROM case_parties
