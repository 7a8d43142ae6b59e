-- Each web hit's path before the first '?' ('' for a null path).
SELECT hit_id, url_path, split_part(coalesce(url_path, ''), '?', 1) AS endpoint FROM web_hits
