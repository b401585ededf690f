SELECT case_code, replace(v.style, chr(10), ' ') AS case_name, m.date,
    m.oregon_open_ended AS oregon_moratorium, m.multnomah_open_ended AS multnomah_moratorium,
    v.status, v.location, p.plaintiff_name, p.defendant_names, p.defendant_addr,
    p.agent_name AS agent, j.judgment_general, j.judgment_creates_lien, j.judgment_dismissal,
    l.tenant_lawyer, l.landlord_lawyer, coalesce(f.fta, 0) AS fta,
    coalesce(f.fta_default, 0) AS fta_default, coalesce(f.fta_first, 0) AS fta_first,
    (l.landlord_lawyer IS NOT NULL)::INT AS landlord_has_lawyer,
    (l.tenant_lawyer IS NOT NULL)::INT AS tenant_has_lawyer,
    CASE WHEN f.fta_first = 1 THEN j.judgment_general ELSE 0 END AS fta_first_x_judgment_general,
    m.month, p.zip
FROM case_overviews v
JOIN ${moratorium_flags} m USING (case_code, case_year)
FULL JOIN ${case_party_lists} p USING (case_code)
FULL JOIN ${any_judgment_flags} j USING (case_code)
FULL JOIN (SELECT * FROM ${fta_flags} WHERE fta + fta_default + fta_first > 0) f USING (case_code)
LEFT JOIN ${case_lawyer_lists} l USING (case_code)
