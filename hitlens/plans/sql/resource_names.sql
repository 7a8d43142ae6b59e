-- Resource names in binary order.
SELECT DISTINCT name FROM star_resources ORDER BY name
