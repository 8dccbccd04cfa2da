WITH census AS ({{bronze_census}})
{{combined_medians}}
