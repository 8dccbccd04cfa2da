SELECT state, postcode,
       max(value) FILTER (metric = 'med_age_persons') AS median_age,
       max(value) FILTER (metric = 'med_ttl_fam_income_weekly') AS median_income,
       max(value) FILTER (metric = 'med_mortgage_repymt_mthly') AS mortgage_payment,
       max(value) FILTER (metric = 'med_rent_weekly') AS rent_payment,
       max(value) FILTER (metric = 'count_households') AS households,
       count(DISTINCT metric)::INTEGER AS metrics_present
FROM ({{bronze_census}})
GROUP BY state, postcode
