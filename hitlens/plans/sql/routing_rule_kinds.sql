-- Routing rules with their kind and match prefix.
SELECT resource_name AS resource, destination_host AS host, pattern,
       CASE WHEN starts_with(pattern, '/pub/databases/') THEN 'ftp'
            WHEN pattern = '/*' THEN 'host' ELSE 'prefix' END AS kind,
       CASE WHEN starts_with(pattern, '/pub/databases/') THEN regexp_replace(pattern, '\*$', '')
            WHEN pattern = '/*' THEN NULL ELSE pattern END AS prefix
FROM routing_rules
