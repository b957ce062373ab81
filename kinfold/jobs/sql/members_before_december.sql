-- The customers as they stood before December, clustered by their matches within postal areas.
WITH
    landed AS (SELECT * FROM customer_rows WHERE landed_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'),
    records AS @current(landed),
    candidates AS @same_area(records),
    links AS @customer_matches(candidates)
SELECT * FROM @clustered(records, links)
