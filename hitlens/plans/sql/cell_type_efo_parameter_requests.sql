-- Requests carrying both q='cell type' and ontologyId='efo'.
SELECT q.* FROM star_requests q
WHERE EXISTS (SELECT 1 FROM star_parameters p WHERE p.request_id = q.id AND p.request_date = q.request_date
                AND p.param_name = 'q' AND p.param_value = 'cell type')
  AND EXISTS (SELECT 1 FROM star_parameters p WHERE p.request_id = q.id AND p.request_date = q.request_date
                AND p.param_name = 'ontologyId' AND p.param_value = 'efo')
