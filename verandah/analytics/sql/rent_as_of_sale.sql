WITH messages AS ({{response_messages}} WHERE metric = 'med_rent_weekly'), rents AS (
    SELECT postcode, response_id, fetched_at, avg(value) AS weekly_rent
    FROM ({{sound_observations}})
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT property_details_url, s.postcode, execution_time, price, response_id, weekly_rent,
       52 * weekly_rent / price AS gross_yield
FROM ({{sales}}) s LEFT JOIN rents r ON r.postcode = s.postcode AND fetched_at <= execution_time
QUALIFY row_number() OVER (
    PARTITION BY property_details_url ORDER BY fetched_at DESC, response_id DESC) = 1
