-- uses: weather_responses, weather_records
WITH latest AS (
    SELECT stn_id, response_id FROM weather_responses WHERE records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stn_id ORDER BY fetched_at DESC, response_id DESC) = 1
), stored AS (
    SELECT stn_id, tm, max(avg_ta) FILTER (isfinite(avg_ta)) AS old_temp
    FROM weather_days SEMI JOIN latest USING (stn_id) WHERE tm IS NOT NULL GROUP BY ALL
), fetched AS (
    SELECT stn_id, tm, max(avg_ta) AS new_temp
    FROM weather_records SEMI JOIN latest USING (response_id) WHERE tm IS NOT NULL GROUP BY ALL
)
SELECT stn_id, tm AS date,
       CASE WHEN stored.tm IS NULL THEN 'added' WHEN fetched.tm IS NULL THEN 'removed'
            WHEN old_temp IS DISTINCT FROM new_temp THEN 'changed' END AS change_type,
       old_temp, new_temp
FROM stored FULL JOIN fetched USING (stn_id, tm)
WHERE change_type IS NOT NULL
