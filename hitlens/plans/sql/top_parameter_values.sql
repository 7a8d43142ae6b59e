-- Per parameter name, its ten most frequent values (ties by value, nulls first) and occurrences.
WITH per_value AS (
  SELECT param_name, param_value AS value, count(*) AS value_count FROM star_parameters GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY param_name ORDER BY value_count DESC, value ASC NULLS FIRST) AS rank,
         sum(value_count) OVER (PARTITION BY param_name) AS occurrences
  FROM per_value)
SELECT param_name, CAST(rank AS INTEGER) AS rank, value, value_count, CAST(occurrences AS BIGINT) AS occurrences
FROM ranked WHERE rank <= 10
