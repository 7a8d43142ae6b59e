-- UTC date, year, month and YYYY/MM/DD folder of each valid web hit instant.
WITH t AS (SELECT hit_id, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND try_cast(substr(ts_text, 1, 10) AS DATE) IS NOT NULL THEN try_strptime(regexp_replace(regexp_replace(ts_text, '^(.{10}) ', '\1T'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END AS event_time FROM web_hits)
SELECT hit_id, event_time, CAST(event_time AS DATE) AS request_date, CAST(year(event_time) AS INTEGER) AS year,
       CAST(month(event_time) AS INTEGER) AS month, strftime(event_time, '%Y/%m/%d') AS folder
FROM t WHERE event_time IS NOT NULL
