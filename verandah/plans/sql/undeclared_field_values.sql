WITH bronze AS (
    SELECT * FROM (SELECT * FROM ({{parsed_lines}}) WHERE fault IS NULL)
    {{current_of_week}}
), fields AS (
    SELECT property_details_url, result, week_start, member.key AS field_name,
           CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
                            WHEN 'NULL' THEN NULL ELSE 'number' END AS json_type,
           member.value AS written
    FROM bronze, json_each(payload) member
)
-- Leaves out json_value, whose spelling is free.
SELECT * EXCLUDE written,
       IF(json_type = 'number', TRY_CAST(written AS DOUBLE), NULL) AS number_value,
       IF(json_type = 'array', json_array_length(written), NULL)::INTEGER AS element_count
FROM fields
WHERE json_type IS NOT NULL AND field_name NOT IN (
    'id', 'propertyDetailsUrl', 'result', 'price', 'propertyType', 'bedrooms', 'bathrooms',
    'carspaces', 'unitNumber', 'streetNumber', 'streetName', 'streetType', 'suburb', 'state',
    'postcode', 'geoLocation', 'agencyId', 'agencyName', 'agencyProfilePageUrl', 'agent', 'city',
    'execution_time')
