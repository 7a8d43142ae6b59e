-- Non-null country names in binary order.
SELECT DISTINCT name FROM star_countries WHERE name IS NOT NULL ORDER BY name
