-- Distinct hits that no rule matches, per source, host and path section.
WITH unrouted AS (
  SELECT 'web' AS source, hit_id, lower(host) AS host, string_split(url_path, '?')[1] AS path, 2 AS slashes
  FROM web_hits h
  WHERE NOT EXISTS (SELECT 1 FROM routing_rules r
                    WHERE lower(r.destination_host) = lower(h.host) AND NOT starts_with(r.pattern, '/pub/databases/')
                      AND (r.pattern = '/*' OR starts_with(h.url_path, r.pattern)))
  UNION ALL
  SELECT 'ftp', hit_id, NULL, file_name, 4
  FROM ftp_hits h
  WHERE NOT EXISTS (SELECT 1 FROM routing_rules r
                    WHERE starts_with(r.pattern, '/pub/databases/')
                      AND contains(' ' || array_to_string(list_filter(regexp_split_to_array(lower(h.file_name), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '), ' ' || array_to_string(list_filter(regexp_split_to_array(lower(regexp_replace(r.pattern, '\*$', '')), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '))))
SELECT source, host,
       CASE WHEN length(path) - length(replace(path, '/', '')) < slashes THEN path
            ELSE array_to_string(string_split(path, '/')[1:slashes], '/') || '/' END AS section,
       count(DISTINCT hit_id) AS hits
FROM unrouted GROUP BY ALL
