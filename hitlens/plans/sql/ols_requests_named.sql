-- OLS requests with the resource name.
SELECT q.id, r.name AS resource, q.request_date, q.endpoint_id, q.request_timestamp, q.country_id
FROM star_requests q JOIN star_resources r ON r.id = q.resource_id WHERE r.name = 'OLS'
