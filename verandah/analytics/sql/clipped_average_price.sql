WITH RECURSIVE sweeps AS (
    SELECT postcode, list(price) AS kept, count(*) AS size, 0 AS rounds
    FROM ({{sales}})
    WHERE postcode IS NOT NULL
    GROUP BY postcode
    UNION ALL
    SELECT postcode, [p FOR p IN kept IF abs(p - mean) <= reach] AS remaining, size, rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) AS reach FROM sweeps)
    WHERE greatest(list_max(kept) - mean, mean - list_min(kept)) > reach
)
SELECT postcode, len(kept) AS kept_count, size - len(kept) AS removed_count,
       list_avg(kept) AS mean_price, rounds
FROM sweeps
QUALIFY rounds = max(rounds) OVER (PARTITION BY postcode)
