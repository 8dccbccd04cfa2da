WITH parsed AS (
    SELECT *, CASE WHEN NOT json_valid(line) THEN NULL
                   WHEN json_type(line, '$.payload.data') = 'OBJECT' THEN line::JSON END AS envelope
    FROM census_landing
), newest AS (
    SELECT metric, max(fetched_at) AS newest_fetched_at
    FROM ({{response_messages}})
    WHERE document IS NOT NULL
    GROUP BY metric
)
SELECT metric, file_path, count(*) AS line_count, count(envelope) AS message_count,
       coalesce(sum(len(json_keys(envelope, '$.payload.data.dataSets[0].observations'))), 0)::BIGINT
           AS observation_count,
       newest_fetched_at,
       CASE WHEN metric NOT IN ('med_age_persons', 'med_ttl_fam_income_weekly',
                                'med_mortgage_repymt_mthly', 'med_rent_weekly', 'count_households')
                THEN 'unused'
            WHEN file_path = min(file_path) OVER (PARTITION BY metric) THEN 'current'
            ELSE 'leftover' END AS role,
       coalesce(epoch_ms(newest_fetched_at) > max(TRY_CAST(envelope ->> 'emitted_at' AS BIGINT)),
                newest_fetched_at IS NOT NULL) AS is_stale
FROM parsed LEFT JOIN newest USING (metric)
GROUP BY metric, file_path, newest_fetched_at
