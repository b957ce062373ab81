SELECT * FROM @current(company_rows)
