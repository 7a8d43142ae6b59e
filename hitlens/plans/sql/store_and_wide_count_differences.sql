-- (date, resource) pairs where the merged wide table and the request store disagree.
WITH canon AS (
  SELECT *,
         CASE WHEN json_valid(parameters) AND json_type(parameters) = 'OBJECT'
              THEN CAST(list_transform(list_sort(json_keys(parameters)),
                     lambda k: [k, json_type(parameters, '$."' || k || '"'),
                           json_extract_string(parameters, '$."' || k || '"')]) AS VARCHAR)
              ELSE chr(0) || parameters END AS fp_parameters
  FROM wide_requests),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY resource, split_part(endpoint, '?', 1), fp_parameters, request_timestamp
           ORDER BY synced_at DESC, endpoint DESC, country DESC, parameters DESC, request_date DESC) AS rn
  FROM canon),
merged AS (
  SELECT request_date, request_timestamp, resource, endpoint, country, parameters, synced_at,
         CAST(year(request_date) AS INTEGER) AS year, CAST(month(request_date) AS INTEGER) AS month
  FROM ranked WHERE rn = 1)
, store AS (SELECT q.request_date, r.name AS resource, count(*) AS store_count
            FROM star_requests q JOIN star_resources r ON r.id = q.resource_id GROUP BY ALL),
wide AS (SELECT request_date, resource, count(*) AS wide_count FROM merged GROUP BY ALL)
SELECT coalesce(s.request_date, w.request_date) AS request_date, coalesce(s.resource, w.resource) AS resource,
       coalesce(s.store_count, 0) AS store_count, coalesce(w.wide_count, 0) AS wide_count,
       coalesce(w.wide_count, 0) - coalesce(s.store_count, 0) AS difference
FROM store s FULL JOIN wide w ON s.request_date = w.request_date AND s.resource = w.resource
WHERE coalesce(w.wide_count, 0) <> coalesce(s.store_count, 0)
