id, property_details_url, result, price, property_type, bedrooms, bathrooms, carspaces,
unit_number, street_number, street_name, street_type, suburb, state, postcode, latitude, longitude
