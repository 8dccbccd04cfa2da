-- The feed as flat records, with the columns that several jobs derive.
SELECT *,
       geo_location.latitude AS latitude,
       geo_location.longitude AS longitude,
       property_details_url || '_' || result AS identifier,
       weekofyear(execution_time)::INTEGER AS week_of_year,
       date_trunc('week', execution_time)::DATE AS week_start,
       result NOT IN ('AUWD', 'AUVB', 'PTSW', 'PTLA', 'AUPI', 'AUHB') AS sold,
       CASE WHEN regexp_full_match(agency_id, '[0-9]{1,18}')
            THEN TRY_CAST(agency_id AS BIGINT) END AS agency_number
FROM listing_feed
