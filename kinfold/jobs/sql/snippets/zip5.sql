-- The first five consecutive digits.
nullif(regexp_extract({0}, '[0-9]{{5}}'), '')
