-- The stations whose latest answer to the request of 2024-03-01 is readable.
-- uses: weather_responses
SELECT stn_id, response_id
FROM weather_responses
WHERE start_dt = '20220101' AND end_dt = '20240229'
QUALIFY row_number() OVER (PARTITION BY stn_id ORDER BY fetched_at DESC, response_id DESC) = 1
    AND records IS NOT NULL
