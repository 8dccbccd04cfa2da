SELECT line_id, file_path,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN postcode IS NULL THEN 'no_postcode'
            WHEN execution_time IS NULL THEN 'bad_time' END AS reason,
       line
FROM ({{parsed_lines}})
WHERE reason IS NOT NULL
