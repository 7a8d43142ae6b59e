-- Row count of each request-store table.
SELECT 'star_resources' AS table_name, count(*) AS row_count FROM star_resources
UNION ALL SELECT 'star_endpoints', count(*) FROM star_endpoints
UNION ALL SELECT 'star_countries', count(*) FROM star_countries
UNION ALL SELECT 'star_requests', count(*) FROM star_requests
UNION ALL SELECT 'star_parameters', count(*) FROM star_parameters
