SELECT postcode,
       avg(value) FILTER (metric = 'med_age_persons') AS median_age,
       avg(value) FILTER (metric = 'med_ttl_fam_income_weekly') AS median_income,
       avg(value) FILTER (metric = 'med_mortgage_repymt_mthly') AS mortgage_payment,
       avg(value) FILTER (metric = 'med_rent_weekly') AS rent_payment,
       avg(value) FILTER (metric = 'count_households') AS households
FROM ({{bronze_census}})
WHERE postcode IS NOT NULL
GROUP BY postcode
