SELECT property_details_url || '_' || result AS identifier, {{home_columns}},
       agency_id, agency_name, agency_profile_page_url, agent,
       city, execution_time, weekofyear(execution_time)::INTEGER AS week_of_year, week_start
FROM (SELECT * FROM ({{parsed_lines}}) WHERE fault IS NULL)
{{current_of_week}}
