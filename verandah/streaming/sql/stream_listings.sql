SELECT {{silver_columns}} FROM ({{weekly_history}})
