WITH places AS (
    SELECT *, {{state_abbreviation}} AS abbreviation FROM ({{census_wide_by_state}})
)
SELECT record_id, property_details_url, postcode, price, p.state AS census_state,
       coalesce(abbreviation = upper(trim(h.state, ' ')), false) AS state_matched,
       median_age, median_income, mortgage_payment, rent_payment, households
FROM ({{weekly_history}}) h LEFT JOIN places p USING (postcode)
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY state_matched DESC, p.state NULLS LAST) = 1
