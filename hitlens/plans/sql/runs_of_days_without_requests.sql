-- Longest runs of days without requests of a resource, by marking every day of the calendar.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY)) AS DATE) AS day FROM star_requests),
missing AS (
  SELECT name AS resource, day FROM (SELECT DISTINCT name FROM star_resources) AS named, days
  WHERE NOT EXISTS (SELECT 1 FROM star_requests q JOIN star_resources r ON r.id = q.resource_id
                    WHERE r.name = named.name AND q.request_date = days.day)),
runs AS (
  SELECT resource, day, day - CAST(row_number() OVER (PARTITION BY resource ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT resource, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM runs GROUP BY resource, run
