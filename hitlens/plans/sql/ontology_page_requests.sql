-- Requests whose endpoint path is LIKE '/ols4/ontologies/%', with the path.
SELECT q.id, e.path AS endpoint_path, q.request_date, q.resource_id, q.request_timestamp, q.country_id
FROM star_requests q JOIN star_endpoints e ON e.id = q.endpoint_id
WHERE e.path LIKE '/ols4/ontologies/%'
