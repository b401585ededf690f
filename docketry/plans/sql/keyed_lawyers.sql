-- Every lawyer record with the key of the lawyer's name.
SELECT *, nullif(lower(regexp_replace(name, '[^\pL\pN]', '', 'g')), '') AS name_key
FROM lawyers
