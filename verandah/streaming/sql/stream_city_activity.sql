SELECT lower(trim(city, ' ')) AS city, window_start, count(*) AS record_count,
       count(*) FILTER (sold) AS sold_count, avg(price) FILTER (sold) AS mean_sold_price
FROM (SELECT *, unnest([week_start, week_start - 7]) AS window_start FROM ({{records_on_time}}))
GROUP BY 1, 2
