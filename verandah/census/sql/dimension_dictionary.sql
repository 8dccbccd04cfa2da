WITH messages AS ({{response_messages}})
SELECT message AS response_id, dimension_position, code_index, dimension_id, code_id, label
FROM ({{message_codes}})
