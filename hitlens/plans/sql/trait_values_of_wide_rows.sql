-- The string value of the top-level trait key of each wide row's parameters, else ''.
SELECT parameters, CASE WHEN json_valid(parameters) AND json_type(parameters, '$."trait"') = 'VARCHAR'
       THEN json_extract_string(parameters, '$."trait"') ELSE '' END AS value FROM wide_requests
