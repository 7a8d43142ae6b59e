-- The three standard wide-table reports as of 2025-07-01.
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
SELECT 'ontology' AS report, 'OLS' AS resource, count(*) AS requests,
       CAST(NULL AS BIGINT) AS unique_endpoints, CAST(NULL AS BIGINT) AS countries FROM merged
WHERE resource = 'OLS' AND request_date >= DATE '2025-06-01'
  AND regexp_extract(endpoint, '/ols4/ontologies/([^/?]+)', 1) = 'efo'
UNION ALL
SELECT 'summary', resource, count(*), count(DISTINCT endpoint), count(DISTINCT country) FROM merged
WHERE request_date >= DATE '2025-06-24' GROUP BY resource
UNION ALL
SELECT 'param', 'GWAS', count(*), NULL, NULL FROM merged
WHERE resource = 'GWAS' AND request_date >= DATE '2025-06-01'
  AND json_valid(parameters) AND json_type(parameters, '$."trait"') = 'VARCHAR'
  AND json_extract_string(parameters, '$."trait"') = 'diabetes'
