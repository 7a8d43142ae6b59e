-- Requests whose path words include 'ontologies', one of 'efo'/'go', not 'terms', and a word
-- starting with 'class'.
WITH w AS (SELECT q.*, e.path AS endpoint_path,
                  list_filter(regexp_split_to_array(lower(e.path), '[^a-z0-9]+'), lambda x: x <> '') AS words
           FROM star_requests q JOIN star_endpoints e ON e.id = q.endpoint_id)
SELECT id, endpoint_path, request_date, resource_id, request_timestamp, country_id FROM w
WHERE list_contains(words, 'ontologies')
  AND (list_contains(words, 'efo') OR list_contains(words, 'go'))
  AND NOT list_contains(words, 'terms')
  AND len(list_filter(words, lambda x: starts_with(x, 'class'))) > 0
