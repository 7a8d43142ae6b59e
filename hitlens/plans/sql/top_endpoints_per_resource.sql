-- Per resource, its ten busiest endpoint paths (ties by path) with resource totals.
WITH per_ep AS (
  SELECT r.name AS resource, e.path AS endpoint, count(*) AS endpoint_requests
  FROM star_requests q JOIN star_resources r ON r.id = q.resource_id
  JOIN star_endpoints e ON e.id = q.endpoint_id GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY resource ORDER BY endpoint_requests DESC, endpoint) AS rank,
         sum(endpoint_requests) OVER (PARTITION BY resource) AS total_requests,
         count(*) OVER (PARTITION BY resource) AS distinct_endpoints
  FROM per_ep)
SELECT resource, CAST(rank AS INTEGER) AS rank, endpoint, endpoint_requests,
       CAST(total_requests AS BIGINT) AS total_requests, distinct_endpoints
FROM ranked WHERE rank <= 10
