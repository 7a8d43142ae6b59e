-- OLS requests whose ontologyId parameter is exactly efo.
SELECT q.id, q.request_date, q.endpoint_id, q.request_timestamp, q.country_id
FROM star_requests q
JOIN star_resources r ON r.id = q.resource_id AND r.name = 'OLS'
WHERE EXISTS (SELECT 1 FROM star_parameters p
              WHERE p.request_id = q.id AND p.request_date = q.request_date
                AND p.param_name = 'ontologyId' AND p.param_value = 'efo')
