-- GWAS requests under /gwas/search (LIKE prefix) carrying trait=diabetes; no row when zero.
SELECT r.name AS resource, count(*) AS matching_requests
FROM star_requests q
JOIN star_resources r ON r.id = q.resource_id
JOIN star_endpoints e ON e.id = q.endpoint_id
WHERE r.name = 'GWAS'
  AND e.path LIKE '/gwas/search%'
  AND EXISTS (SELECT 1 FROM star_parameters p
              WHERE p.request_id = q.id AND p.request_date = q.request_date
                AND p.param_name = 'trait' AND p.param_value = 'diabetes')
GROUP BY r.name
HAVING count(*) > 0
