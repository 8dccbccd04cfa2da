SELECT property_type, bedrooms, count(*) AS listing_weeks, count(price) AS priced,
       min(price) AS min_price, max(price) AS max_price
FROM ({{weekly_history}})
SEMI JOIN (SELECT postcode FROM ({{bronze_census}})
           WHERE metric = 'med_rent_weekly' AND value >= 500) USING (postcode)
GROUP BY ALL
