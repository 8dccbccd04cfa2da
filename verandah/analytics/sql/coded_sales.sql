SELECT * REPLACE (upper(trim(state, ' ')) AS state,
                  upper(trim(suburb, ' ')) AS suburb,
                  upper(trim(property_type, ' ')) AS property_type)
FROM ({{sales}})
