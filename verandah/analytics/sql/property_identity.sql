WITH RECURSIVE links AS (
    SELECT DISTINCT property_details_url AS url,
           unnest([id::VARCHAR, to_json({{address}})::VARCHAR]) AS link
    FROM ({{sightings}})
), reachable(url, other) AS (
    SELECT url, url FROM links
    UNION
    SELECT r.url, b.url FROM reachable r JOIN links a ON a.url = r.other JOIN links b USING (link)
)
SELECT url AS property_details_url, min(other) AS property_key, count(*) AS url_count
FROM reachable
GROUP BY url
