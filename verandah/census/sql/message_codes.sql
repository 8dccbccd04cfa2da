SELECT message, dimension_count, dimension_position,
       (generate_subscripts(codes, 1) - 1)::INTEGER AS code_index,
       dimension_id, unnest(codes) ->> 'id' AS code_id, unnest(codes) ->> 'name' AS label
FROM ({{message_dimensions}})
