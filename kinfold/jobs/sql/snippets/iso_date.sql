-- The date, if the text is exactly a real date written yyyy-MM-dd.
CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d') AND {0} >= '0001'
    THEN try_cast({0} AS DATE) END
