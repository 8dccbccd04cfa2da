-- The four medians of the table `census`, side by side.
SELECT state, {{state_abbreviation}} AS state_abbr, postcode,
       value AS median_age, median_income, mortgage_payment, rent_payment
FROM (SELECT * FROM census WHERE metric = 'med_age_persons')
LEFT JOIN (SELECT postcode, value AS median_income
           FROM census WHERE metric = 'med_ttl_fam_income_weekly') USING (postcode)
LEFT JOIN (SELECT postcode, value AS mortgage_payment
           FROM census WHERE metric = 'med_mortgage_repymt_mthly') USING (postcode)
LEFT JOIN (SELECT postcode, value AS rent_payment
           FROM census WHERE metric = 'med_rent_weekly') USING (postcode)
