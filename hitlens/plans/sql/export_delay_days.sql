-- Routed hits with valid instants per resource and days between event and export (UTC dates).
WITH routed AS (
WITH web_groups AS (
  SELECT DISTINCT resource_name, lower(destination_host) AS host FROM routing_rules
  WHERE NOT starts_with(pattern, '/pub/databases/')),
ftp_groups AS (
  SELECT DISTINCT resource_name FROM routing_rules WHERE starts_with(pattern, '/pub/databases/'))
SELECT 'web' AS source, h.hit_id, g.resource_name AS resource, h.ts_text, h.host, h.url_path,
       CAST(NULL AS VARCHAR) AS file_name, h.geo.country_name AS country_name, h.fetched_at
FROM web_hits h JOIN web_groups g ON lower(h.host) = g.host
WHERE EXISTS (SELECT 1 FROM routing_rules r
              WHERE r.resource_name = g.resource_name AND lower(r.destination_host) = g.host
                AND NOT starts_with(r.pattern, '/pub/databases/')
                AND (r.pattern = '/*' OR starts_with(h.url_path, r.pattern)))
UNION ALL
SELECT 'ftp', h.hit_id, g.resource_name, h.ts_text, h.host, h.url_path, h.file_name,
       h.geo.country_name, h.fetched_at
FROM ftp_hits h JOIN ftp_groups g ON true
WHERE EXISTS (SELECT 1 FROM routing_rules r
              WHERE r.resource_name = g.resource_name AND starts_with(r.pattern, '/pub/databases/')
                AND contains(' ' || array_to_string(list_filter(regexp_split_to_array(lower(h.file_name), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '), ' ' || array_to_string(list_filter(regexp_split_to_array(lower(regexp_replace(r.pattern, '\*$', '')), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' ')))),
t AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND try_cast(substr(ts_text, 1, 10) AS DATE) IS NOT NULL THEN try_strptime(regexp_replace(regexp_replace(ts_text, '^(.{10}) ', '\1T'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END AS event_time FROM routed)
SELECT resource, CAST(date_diff('day', CAST(event_time AS DATE), CAST(fetched_at AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS hits
FROM t WHERE event_time IS NOT NULL GROUP BY ALL
