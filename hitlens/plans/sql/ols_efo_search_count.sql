-- Distinct OLS requests naming efo by a whole path word or by ontologyId=efo; no row when zero.
SELECT 'OLS' AS resource, count(*) AS matching_requests
FROM star_requests q
JOIN star_resources r ON r.id = q.resource_id AND r.name = 'OLS'
LEFT JOIN star_endpoints e ON e.id = q.endpoint_id
WHERE list_contains(regexp_split_to_array(lower(coalesce(e.path, '')), '[^a-z0-9]+'), 'efo')
   OR EXISTS (SELECT 1 FROM star_parameters p
              WHERE p.request_id = q.id AND p.request_date = q.request_date
                AND p.param_name = 'ontologyId' AND p.param_value = 'efo')
HAVING count(*) > 0
