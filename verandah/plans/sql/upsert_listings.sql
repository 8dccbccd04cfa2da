WITH source AS ({{weekly_history}})
{{merged_store}}
