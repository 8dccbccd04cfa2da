SELECT message,
       min(dimension_position) FILTER (dimension_id = 'STATE') AS state_at,
       min(dimension_position) FILTER (dimension_id = 'REGION') AS region_at
FROM ({{message_dimensions}})
GROUP BY message
