-- Requests per date, resource, endpoint path and country name (null country its own group).
SELECT q.request_date, r.name AS resource_name, e.path AS endpoint_path, c.name AS country_name,
       count(*) AS request_count
FROM star_requests q
JOIN star_resources r ON r.id = q.resource_id
JOIN star_endpoints e ON e.id = q.endpoint_id
LEFT JOIN star_countries c ON c.id = q.country_id
GROUP BY ALL
