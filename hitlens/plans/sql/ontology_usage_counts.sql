-- Every ontology named by an OLS ontologyId value or entity path, with the distinct OLS
-- requests that the (lower-cased) ontology search finds for it.
WITH ols AS (
  SELECT q.* FROM star_requests q JOIN star_resources r ON r.id = q.resource_id WHERE r.name = 'OLS'),
ols_endpoints AS (
  SELECT e.* FROM star_endpoints e JOIN star_resources r ON r.id = e.resource_id WHERE r.name = 'OLS'),
ols_params AS (
  SELECT p.* FROM star_parameters p
  JOIN ols q ON p.request_id = q.id AND p.request_date = q.request_date
  WHERE p.param_name = 'ontologyId'),
candidates AS (
  SELECT DISTINCT o FROM (
    SELECT param_value AS o FROM ols_params
    UNION ALL
    SELECT regexp_extract(path, '/ols4/ontologies/([^/?]+)', 1) FROM ols_endpoints)
  WHERE o IS NOT NULL AND o <> ''),
words AS (
  SELECT q.id, q.request_date,
         unnest(regexp_split_to_array(lower(coalesce(e.path, '')), '[^a-z0-9]+')) AS term
  FROM ols q LEFT JOIN star_endpoints e ON e.id = q.endpoint_id),
matches AS (
  SELECT id, request_date, term FROM words WHERE term <> ''
  UNION
  SELECT request_id, request_date, param_value FROM ols_params),
per_term AS (
  SELECT term, count(DISTINCT (id, request_date)) AS n FROM matches GROUP BY term)
SELECT c.o AS ontology_id, coalesce(t.n, 0) AS requests
FROM candidates c LEFT JOIN per_term t ON t.term = lower(c.o)
