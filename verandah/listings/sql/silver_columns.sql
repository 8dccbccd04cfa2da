identifier, {{home_columns}},
agency_number AS agency_id, agency_name, agency_profile_page_url, agent,
city, execution_time, week_of_year, week_start
