-- Row count and first/last request instant of the request store.
SELECT count(*) AS rows, min(request_timestamp) AS first_ts, max(request_timestamp) AS last_ts
FROM star_requests
