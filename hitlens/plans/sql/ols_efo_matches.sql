-- OLS requests matching efo, and whether by path word, parameter or both.
WITH f AS (
  SELECT q.id,
         list_contains(regexp_split_to_array(lower(coalesce(e.path, '')), '[^a-z0-9]+'), 'efo') AS by_path,
         EXISTS (SELECT 1 FROM star_parameters p
                 WHERE p.request_id = q.id AND p.request_date = q.request_date
                   AND p.param_name = 'ontologyId' AND p.param_value = 'efo') AS by_param
  FROM star_requests q
  JOIN star_resources r ON r.id = q.resource_id AND r.name = 'OLS'
  LEFT JOIN star_endpoints e ON e.id = q.endpoint_id)
SELECT id AS request_id,
       CASE WHEN by_path AND by_param THEN 'both' WHEN by_path THEN 'path' ELSE 'parameter' END AS matched_by
FROM f WHERE by_path OR by_param
