SELECT case_code, case_name, date, oregon_moratorium, multnomah_moratorium, status, location,
    plaintiff_name, defendant_names, defendant_addr, agent_name, tenant_lawyer, landlord_lawyer,
    landlord_has_lawyer, tenant_has_lawyer, month, zip
FROM ${flat_file}
