-- Requests strictly later than 2025-07-01 00:00 UTC minus 30 days.
SELECT * FROM star_requests WHERE request_timestamp > TIMESTAMPTZ '2025-06-01 00:00:00+00'
