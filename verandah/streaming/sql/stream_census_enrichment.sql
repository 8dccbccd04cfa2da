SELECT record_id, property_details_url, postcode, price,
       median_age, median_income, mortgage_payment, rent_payment
FROM listing_feed LEFT JOIN ({{postcode_figures}}) USING (postcode)
WHERE postcode IS NOT NULL
