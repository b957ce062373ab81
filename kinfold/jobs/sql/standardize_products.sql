SELECT * FROM @current(product_rows)
