-- The 5,000 newest web hits of the logged year, newest first, ties by hit_id then fetched_at.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND try_cast(substr(ts_text, 1, 10) AS DATE) IS NOT NULL THEN try_strptime(regexp_replace(regexp_replace(ts_text, '^(.{10}) ', '\1T'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END AS event_time FROM web_hits),
w AS (SELECT * FROM t WHERE event_time >= TIMESTAMPTZ '2024-06-30 00:00:00+00'
      AND event_time < TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, hit_id DESC, fetched_at DESC) AS INTEGER) AS rank,
       hit_id, event_time, url_path, fetched_at
FROM w ORDER BY event_time DESC, hit_id DESC, fetched_at DESC LIMIT 5000
