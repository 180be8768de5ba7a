SELECT company_id, company_name FROM dim_company
