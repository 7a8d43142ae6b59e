-- Requests of every resource carrying trait=diabetes, labelled ALL; no row when zero.
SELECT 'ALL' AS resource, count(*) AS matching_requests
FROM star_requests q
WHERE EXISTS (SELECT 1 FROM star_parameters p
              WHERE p.request_id = q.id AND p.request_date = q.request_date
                AND p.param_name = 'trait' AND p.param_value = 'diabetes')
HAVING count(*) > 0
