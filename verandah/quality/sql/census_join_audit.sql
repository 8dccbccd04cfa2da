WITH listings AS (
    SELECT postcode, count(*) AS listing_rows FROM ({{weekly_history}}) GROUP BY postcode
), sizes AS (
    SELECT postcode, listing_rows,
           count(*) FILTER (metric = 'med_age_persons') AS age_rows,
           count(*) FILTER (metric = 'med_ttl_fam_income_weekly') AS incomes,
           count(*) FILTER (metric = 'med_mortgage_repymt_mthly') AS mortgages,
           count(*) FILTER (metric = 'med_rent_weekly') AS rents
    FROM listings LEFT JOIN ({{bronze_census}}) USING (postcode)
    GROUP BY ALL
)
SELECT postcode, listing_rows, age_rows,
       if(age_rows = 0, 1,
          age_rows * greatest(incomes, 1) * greatest(mortgages, 1) * greatest(rents, 1)) AS fan_out,
       listing_rows * fan_out AS detail_rows,
       CASE WHEN age_rows = 0 THEN 'unmatched'
            WHEN fan_out > 1 THEN 'multiplied'
            WHEN least(incomes, mortgages, rents) = 0 THEN 'incomplete'
            ELSE 'matched' END AS status
FROM sizes
