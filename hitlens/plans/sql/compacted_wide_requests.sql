-- The merged wide table without synced_at, with year and month.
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
SELECT request_date, request_timestamp, resource, endpoint, country, parameters, year, month FROM merged
