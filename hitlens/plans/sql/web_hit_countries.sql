-- Each web hit's country: null when missing or empty, 'Unknown' in the wide form.
SELECT hit_id, nullif(geo.country_name, '') AS country, coalesce(nullif(geo.country_name, ''), 'Unknown') AS wide_country
FROM web_hits
