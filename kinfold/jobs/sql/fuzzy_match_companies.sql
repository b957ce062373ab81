SELECT * FROM @company_matches(standardize_companies)
