-- uses: weather_records
SELECT stn_id, tm AS date, avg_ta AS avg_temp, response_id
FROM weather_records
WHERE tm IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stn_id, tm ORDER BY fetched_at DESC, response_id DESC, record_no DESC
) = 1
