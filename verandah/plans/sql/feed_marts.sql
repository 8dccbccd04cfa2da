WITH history AS ({{weekly_history}}), census AS ({{bronze_census}}), {{marts}}
