WITH members AS (
    SELECT file_path, unnest(json_keys(payload)) AS field_name,
           json_type(unnest(json_extract(payload, '$.*'))) AS kind
    FROM ({{parsed_lines}})
    WHERE fault IS NULL
)
SELECT field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                 WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
                 ELSE lower(kind) END AS json_type,
       count(*) AS line_count, min(file_path) AS first_file, max(file_path) AS last_file,
       field_name IN ('id', 'propertyDetailsUrl', 'result', 'price', 'propertyType', 'bedrooms',
                      'bathrooms', 'carspaces', 'unitNumber', 'streetNumber', 'streetName',
                      'streetType', 'suburb', 'state', 'postcode', 'geoLocation', 'agencyId',
                      'agencyName', 'agencyProfilePageUrl', 'agent', 'city',
                      'execution_time') AS declared
FROM members
GROUP BY ALL
