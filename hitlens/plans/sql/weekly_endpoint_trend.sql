-- Requests per resource, endpoint and week, and the change from the week before.
WITH weekly AS (
    SELECT r.name AS resource, e.path AS endpoint, CAST(date_trunc('week', q.request_date) AS DATE) AS week_start, count(*) AS n
    FROM star_requests q JOIN star_resources r ON r.id = q.resource_id JOIN star_endpoints e ON e.id = q.endpoint_id
    GROUP BY ALL
), weeks AS (
    SELECT resource, endpoint, week_start FROM weekly
    UNION
    SELECT resource, endpoint, CAST(week_start + INTERVAL 7 DAY AS DATE) FROM weekly
)
SELECT w.resource, w.endpoint, w.week_start, coalesce(a.n, 0) AS requests,
       CASE WHEN w.week_start > (SELECT min(week_start) FROM weekly) THEN coalesce(a.n, 0) - coalesce(b.n, 0) END AS change
FROM weeks w
LEFT JOIN weekly a ON a.resource = w.resource AND a.endpoint = w.endpoint AND a.week_start = w.week_start
LEFT JOIN weekly b ON b.resource = w.resource AND b.endpoint = w.endpoint AND b.week_start = w.week_start - INTERVAL 7 DAY
WHERE w.week_start <= (SELECT max(week_start) FROM weekly)
