-- The key of the resource named GWAS.
SELECT 'resource' AS dimension, name, id FROM star_resources WHERE name = 'GWAS'
