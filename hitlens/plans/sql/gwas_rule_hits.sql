-- Hits of each GWAS rule, web and FTP, one row per (hit, rule); duplicates kept.
SELECT 'web' AS source, h.hit_id, r.resource_name AS resource, r.pattern, h.ts_text, h.url_path,
       CAST(NULL AS VARCHAR) AS file_name, h.fetched_at
FROM web_hits h JOIN routing_rules r ON lower(h.host) = lower(r.destination_host)
WHERE r.resource_name = 'GWAS' AND NOT starts_with(r.pattern, '/pub/databases/')
  AND (r.pattern = '/*' OR starts_with(h.url_path, r.pattern))
UNION ALL
SELECT 'ftp', h.hit_id, r.resource_name, r.pattern, h.ts_text, h.url_path, h.file_name, h.fetched_at
FROM ftp_hits h JOIN routing_rules r ON starts_with(r.pattern, '/pub/databases/')
WHERE r.resource_name = 'GWAS' AND contains(' ' || array_to_string(list_filter(regexp_split_to_array(lower(h.file_name), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '), ' ' || array_to_string(list_filter(regexp_split_to_array(lower(regexp_replace(r.pattern, '\*$', '')), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '))
