-- Each distinct message, with its payload as `document` if that is one JSON object.
SELECT *, CASE WHEN @is_object(payload) THEN payload END AS document
FROM (SELECT DISTINCT * FROM supplier_feed)
