-- Records a and b of a table that are at most so many places apart in the order of a column.
WITH placed AS (SELECT *, row_number() OVER (ORDER BY {1}, id) AS place FROM {0}
    WHERE {1} IS NOT NULL)
SELECT a, b FROM placed a JOIN placed b ON b.place BETWEEN a.place + 1 AND a.place + {2}
