SELECT row_number() OVER (ORDER BY upper(h.state) NULLS FIRST, property_type NULLS FIRST,
                                   bedrooms DESC NULLS LAST, record_id) AS row_position,
       upper(h.state) AS state, property_type, bedrooms, record_id, property_details_url, price
FROM ({{weekly_history}}) h
