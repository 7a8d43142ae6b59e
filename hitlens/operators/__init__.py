"""DataFrame -> DataFrame operators: routing, parsing, store upkeep, search and reports."""
