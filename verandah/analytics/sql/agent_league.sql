WITH named AS (
    SELECT DISTINCT property_details_url, price, lower(trim(agency_name, ' ')) AS agency_name,
           lower(trim(unnest(string_split(agent, ',')), ' ')) AS agent_name
    FROM ({{sales}})
), shared AS (
    SELECT *, count(*) OVER (PARTITION BY property_details_url) AS team_size
    FROM named
    WHERE agent_name <> ''
)
SELECT agency_name, agent_name, count(*) AS sale_count,
       count(*) FILTER (team_size = 1) AS solo_count, sum(price / team_size) AS credited_value
FROM shared
GROUP BY agency_name, agent_name
