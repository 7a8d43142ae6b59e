-- Web hits of '/*' rules: host equal ignoring case, any path; one row per (hit, rule).
SELECT h.hit_id, r.resource_name AS resource, h.host, h.url_path, h.fetched_at
FROM web_hits h JOIN routing_rules r ON lower(h.host) = lower(r.destination_host)
WHERE r.pattern = '/*'
