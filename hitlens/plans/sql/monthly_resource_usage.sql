-- Requests, distinct endpoints and distinct known countries per resource and month.
SELECT r.name AS resource, CAST(year(q.request_date) AS INTEGER) AS year,
       CAST(month(q.request_date) AS INTEGER) AS month,
       count(*) AS requests, count(DISTINCT q.endpoint_id) AS endpoints,
       count(DISTINCT q.country_id) AS countries
FROM star_requests q JOIN star_resources r ON r.id = q.resource_id
GROUP BY ALL
