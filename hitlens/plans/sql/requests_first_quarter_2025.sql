-- Requests dated 2025-01-01 through 2025-03-31.
SELECT * FROM star_requests WHERE request_date >= DATE '2025-01-01' AND request_date <= DATE '2025-03-31'
