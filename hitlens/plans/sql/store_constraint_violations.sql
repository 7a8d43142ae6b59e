-- Violations of the request store's length, uniqueness and foreign-key rules.
SELECT 'resource_name_length' AS rule, count(*) AS violations FROM star_resources WHERE length(name) > 100
UNION ALL SELECT 'country_name_length', count(*) FROM star_countries WHERE length(name) > 255
UNION ALL SELECT 'param_name_length', count(*) FROM star_parameters WHERE length(param_name) > 100
UNION ALL SELECT 'resource_name_unique', count(*) - count(DISTINCT name) FROM star_resources
UNION ALL SELECT 'country_name_unique', count(*) - count(DISTINCT name) FROM star_countries
UNION ALL SELECT 'endpoint_unique', count(*) - (SELECT count(*) FROM (SELECT DISTINCT path, resource_id FROM star_endpoints)) FROM star_endpoints
UNION ALL SELECT 'request_unique', count(*) - (SELECT count(*) FROM (SELECT DISTINCT request_date, request_timestamp, endpoint_id, resource_id FROM star_requests)) FROM star_requests
UNION ALL SELECT 'request_resource_fk', count(*) FROM star_requests q WHERE NOT EXISTS (SELECT 1 FROM star_resources r WHERE r.id = q.resource_id)
UNION ALL SELECT 'request_endpoint_fk', count(*) FROM star_requests q WHERE NOT EXISTS (SELECT 1 FROM star_endpoints e WHERE e.id = q.endpoint_id)
UNION ALL SELECT 'request_country_fk', count(*) FROM star_requests q WHERE q.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_countries c WHERE c.id = q.country_id)
UNION ALL SELECT 'endpoint_resource_fk', count(*) FROM star_endpoints e WHERE NOT EXISTS (SELECT 1 FROM star_resources r WHERE r.id = e.resource_id)
UNION ALL SELECT 'parameter_request_fk', count(*) FROM star_parameters p WHERE NOT EXISTS (SELECT 1 FROM star_requests q WHERE q.id = p.request_id AND q.request_date = p.request_date)
UNION ALL SELECT 'endpoint_resource_match', count(*) FROM star_requests q JOIN star_endpoints e ON e.id = q.endpoint_id WHERE e.resource_id <> q.resource_id
