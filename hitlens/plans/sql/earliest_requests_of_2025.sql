-- The 500,000 oldest requests after 2025-01-01 00:00 UTC, by instant then id.
SELECT row_number() OVER (ORDER BY request_timestamp, id) AS rank, id, request_timestamp
FROM star_requests WHERE request_timestamp > TIMESTAMPTZ '2025-01-01 00:00:00+00'
ORDER BY request_timestamp, id LIMIT 500000
