SELECT * FROM ({{feed_records}})
{{current_of_week}}
