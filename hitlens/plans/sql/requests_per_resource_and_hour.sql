-- Requests per resource and UTC hour of day.
SELECT r.name AS resource, CAST(hour(q.request_timestamp) AS INTEGER) AS hour, count(*) AS requests
FROM star_requests q JOIN star_resources r ON r.id = q.resource_id
GROUP BY ALL
