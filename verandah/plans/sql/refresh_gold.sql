WITH history AS (SELECT * FROM listing_store), census AS ({{bronze_census}}), {{marts}}
SELECT mart, row_count, coalesce(total, 0)::BIGINT AS total FROM mart_sizes
