WITH positions AS ({{named_positions}})
SELECT * EXCLUDE (document, fault)
FROM ({{decoded_observations}}) JOIN messages USING (message)
WHERE fault IS NULL
