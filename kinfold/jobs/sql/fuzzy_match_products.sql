SELECT * FROM @product_matches(standardize_products, product_name_std[1])
