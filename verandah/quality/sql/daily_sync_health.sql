WITH days AS (
    SELECT lower(trim(city, ' ')) AS city, execution_time::DATE AS fetch_date,
           count(DISTINCT execution_time) AS fetches, count(DISTINCT record_id) AS records,
           count(*) AS deliveries,
           floor(max(epoch_us(landed_at) - epoch_us(execution_time)) / 1e6)::BIGINT AS delay
    FROM listing_feed
    GROUP BY 1, 2
), calendar AS (
    SELECT city,
           unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY))::DATE
               AS fetch_date
    FROM days
    GROUP BY city
)
SELECT city, fetch_date, coalesce(fetches, 0) AS fetch_count, coalesce(records, 0) AS record_count,
       coalesce(deliveries - records, 0) AS redelivered, delay AS max_delay_seconds,
       (fetch_date - max(days.fetch_date) OVER (PARTITION BY city ORDER BY fetch_date))::INTEGER
           AS days_since_fetch
FROM calendar LEFT JOIN days USING (city, fetch_date)
