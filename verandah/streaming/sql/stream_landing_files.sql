SELECT file_path, count(*) FILTER (fault IS NULL) AS record_count, count(fault) AS reject_count,
       count(price) AS priced_count
FROM ({{parsed_lines}})
GROUP BY file_path
