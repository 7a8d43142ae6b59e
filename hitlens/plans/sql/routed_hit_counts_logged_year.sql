-- Hits per rule, per resource (pattern null) and overall, for hits of the logged year.
WITH web AS (SELECT * FROM web_hits WHERE (CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND try_cast(substr(ts_text, 1, 10) AS DATE) IS NOT NULL THEN try_strptime(regexp_replace(regexp_replace(ts_text, '^(.{10}) ', '\1T'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END) >= TIMESTAMPTZ '2024-06-30 00:00:00+00'
             AND (CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND try_cast(substr(ts_text, 1, 10) AS DATE) IS NOT NULL THEN try_strptime(regexp_replace(regexp_replace(ts_text, '^(.{10}) ', '\1T'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END) < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
ftp AS (SELECT * FROM ftp_hits WHERE (CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND try_cast(substr(ts_text, 1, 10) AS DATE) IS NOT NULL THEN try_strptime(regexp_replace(regexp_replace(ts_text, '^(.{10}) ', '\1T'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END) >= TIMESTAMPTZ '2024-06-30 00:00:00+00'
        AND (CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND try_cast(substr(ts_text, 1, 10) AS DATE) IS NOT NULL THEN try_strptime(regexp_replace(regexp_replace(ts_text, '^(.{10}) ', '\1T'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END) < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
by_rule AS (
  SELECT r.resource_name AS resource, r.pattern, count(h.hit_id) AS hits FROM routing_rules r
  LEFT JOIN web h ON lower(h.host) = lower(r.destination_host) AND NOT starts_with(r.pattern, '/pub/databases/')
       AND (r.pattern = '/*' OR starts_with(h.url_path, r.pattern))
  WHERE NOT starts_with(r.pattern, '/pub/databases/') GROUP BY ALL
  UNION ALL
  SELECT r.resource_name, r.pattern, count(h.hit_id) FROM routing_rules r
  LEFT JOIN ftp h ON contains(' ' || array_to_string(list_filter(regexp_split_to_array(lower(h.file_name), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '), ' ' || array_to_string(list_filter(regexp_split_to_array(lower(regexp_replace(r.pattern, '\*$', '')), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '))
  WHERE starts_with(r.pattern, '/pub/databases/') GROUP BY ALL),
routed AS (
WITH web_groups AS (
  SELECT DISTINCT resource_name, lower(destination_host) AS host FROM routing_rules
  WHERE NOT starts_with(pattern, '/pub/databases/')),
ftp_groups AS (
  SELECT DISTINCT resource_name FROM routing_rules WHERE starts_with(pattern, '/pub/databases/'))
SELECT 'web' AS source, h.hit_id, g.resource_name AS resource, h.ts_text, h.host, h.url_path,
       CAST(NULL AS VARCHAR) AS file_name, h.geo.country_name AS country_name, h.fetched_at
FROM web h JOIN web_groups g ON lower(h.host) = g.host
WHERE EXISTS (SELECT 1 FROM routing_rules r
              WHERE r.resource_name = g.resource_name AND lower(r.destination_host) = g.host
                AND NOT starts_with(r.pattern, '/pub/databases/')
                AND (r.pattern = '/*' OR starts_with(h.url_path, r.pattern)))
UNION ALL
SELECT 'ftp', h.hit_id, g.resource_name, h.ts_text, h.host, h.url_path, h.file_name,
       h.geo.country_name, h.fetched_at
FROM ftp h JOIN ftp_groups g ON true
WHERE EXISTS (SELECT 1 FROM routing_rules r
              WHERE r.resource_name = g.resource_name AND starts_with(r.pattern, '/pub/databases/')
                AND contains(' ' || array_to_string(list_filter(regexp_split_to_array(lower(h.file_name), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '), ' ' || array_to_string(list_filter(regexp_split_to_array(lower(regexp_replace(r.pattern, '\*$', '')), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '))))
SELECT resource, pattern, hits FROM by_rule
UNION ALL
SELECT g.resource, NULL, count(t.hit_id) FROM (SELECT DISTINCT resource_name AS resource FROM routing_rules) g
LEFT JOIN routed t ON t.resource = g.resource GROUP BY g.resource
UNION ALL
SELECT NULL, NULL, count(*) FROM routed
