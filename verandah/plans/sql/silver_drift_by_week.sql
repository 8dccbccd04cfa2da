SELECT week_start,
       count(*) FILTER (status = 'missing') AS missing_keys,
       count(*) FILTER (status = 'changed') AS changed_keys,
       count(*) FILTER (status = 'repeated') AS repeated_keys,
       count(*) FILTER (status = 'extra') AS extra_keys,
       repeated_keys + extra_keys > 0 OR week_start < (
           SELECT coalesce(max(week_start), '-infinity') FROM ({{stored_listings}})
       ) AS needs_backfill
FROM ({{reconcile_listing_store}})
GROUP BY week_start
