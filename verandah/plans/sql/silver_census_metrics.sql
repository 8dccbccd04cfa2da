SELECT CASE metric WHEN 'med_age_persons' THEN 'median_age'
                   WHEN 'med_ttl_fam_income_weekly' THEN 'median_income'
                   WHEN 'med_mortgage_repymt_mthly' THEN 'mortgage_payment'
                   WHEN 'med_rent_weekly' THEN 'rent_payment'
                   WHEN 'count_households' THEN 'household_size' END AS table_name,
       state, {{state_abbreviation}} AS state_abbr, postcode, value
FROM ({{bronze_census}})
