-- Distinct downloads (hit ids) and non-empty countries per routed FTP file and UTC month.
WITH per_rule AS (
  SELECT h.*, r.resource_name AS resource FROM ftp_hits h
  JOIN routing_rules r ON starts_with(r.pattern, '/pub/databases/')
  WHERE contains(' ' || array_to_string(list_filter(regexp_split_to_array(lower(h.file_name), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '), ' ' || array_to_string(list_filter(regexp_split_to_array(lower(regexp_replace(r.pattern, '\*$', '')), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '))),
t AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND try_cast(substr(ts_text, 1, 10) AS DATE) IS NOT NULL THEN try_strptime(regexp_replace(regexp_replace(ts_text, '^(.{10}) ', '\1T'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END AS event_time FROM per_rule)
SELECT resource, file_name, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       count(DISTINCT hit_id) AS downloads, count(DISTINCT nullif(geo.country_name, '')) AS countries
FROM t WHERE event_time IS NOT NULL GROUP BY ALL
