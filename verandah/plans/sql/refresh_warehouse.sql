WITH bronze AS ({{bronze_listings_from_files}}),
     history AS (SELECT * FROM bronze WHERE week_start IS NOT NULL),
     census AS ({{bronze_census}}),
     {{marts}},
     metric_sizes AS (
         SELECT bronze_table, silver_table, count(row_key) AS row_count
         FROM (VALUES ('med_age_persons', 'med_age', 'median_age'),
                      ('med_ttl_fam_income_weekly', 'med_income', 'median_income'),
                      ('med_mortgage_repymt_mthly', 'mortgage_pymt', 'mortgage_payment'),
                      ('med_rent_weekly', 'rent_pymt', 'rent_payment'),
                      ('count_households', 'hhld_size', 'household_size')
              ) AS metrics(metric, bronze_table, silver_table)
         LEFT JOIN census USING (metric)
         GROUP BY ALL
     )
SELECT 'bronze' AS layer, 'sales_listings' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'bronze', bronze_table, row_count FROM metric_sizes
UNION ALL SELECT 'silver', 'sales_listings', count(*) FROM history
UNION ALL SELECT 'silver', silver_table, row_count FROM metric_sizes
UNION ALL SELECT 'silver', 'census_combined', count(*) FROM ({{combined_medians}})
UNION ALL SELECT 'gold', mart, row_count FROM mart_sizes
