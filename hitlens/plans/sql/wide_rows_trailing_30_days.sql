-- Wide rows dated 2025-06-01 or later.
SELECT * FROM wide_requests WHERE request_date >= DATE '2025-06-01'
