-- FTP hits whose file-name words hold an FTP rule's words in order, the last as a prefix.
SELECT h.hit_id, r.resource_name AS resource, h.file_name, h.url_path, h.fetched_at
FROM ftp_hits h JOIN routing_rules r ON starts_with(r.pattern, '/pub/databases/')
WHERE contains(' ' || array_to_string(list_filter(regexp_split_to_array(lower(h.file_name), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '), ' ' || array_to_string(list_filter(regexp_split_to_array(lower(regexp_replace(r.pattern, '\*$', '')), '[^\p{L}\p{N}]+'), lambda w: w <> ''), ' '))
