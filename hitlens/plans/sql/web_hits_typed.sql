-- Web hits as the typed hit table: no file name, geo country name flattened.
SELECT hit_id, index_name, ts_text, host, url_path, CAST(NULL AS VARCHAR) AS file_name,
       geo.country_name AS country_name, fetched_at FROM web_hits
