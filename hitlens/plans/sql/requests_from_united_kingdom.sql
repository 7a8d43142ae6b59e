-- Requests whose country is exactly 'United Kingdom'.
SELECT q.* FROM star_requests q WHERE q.country_id IN (SELECT id FROM star_countries WHERE name = 'United Kingdom')
