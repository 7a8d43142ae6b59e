-- For OLS wide rows the ontology named by an /ols4/ontologies/ path, else ''.
SELECT resource, endpoint, CASE WHEN resource = 'OLS' THEN regexp_extract(endpoint, '/ols4/ontologies/([^/?]+)', 1)
       ELSE '' END AS ontology_id FROM wide_requests
