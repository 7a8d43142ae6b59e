-- Requests per resource and country over all dates; unknown country is null.
SELECT r.name AS resource, c.name AS country, count(*) AS requests
FROM star_requests q
JOIN star_resources r ON r.id = q.resource_id
LEFT JOIN star_countries c ON c.id = q.country_id
GROUP BY ALL
