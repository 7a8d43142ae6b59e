-- Web hits of path-prefix rules: host equal ignoring case, url_path starting with the pattern.
SELECT h.hit_id, r.resource_name AS resource, h.host, h.url_path, h.fetched_at
FROM web_hits h JOIN routing_rules r ON lower(h.host) = lower(r.destination_host)
WHERE r.pattern <> '/*' AND NOT starts_with(r.pattern, '/pub/databases/')
  AND starts_with(h.url_path, r.pattern)
