-- uses: weather_records, refreshed_stations
SELECT * EXCLUDE (response_id, fetched_at, record_no)
FROM weather_records SEMI JOIN refreshed_stations USING (response_id)
UNION ALL BY NAME
SELECT * FROM weather_days ANTI JOIN refreshed_stations USING (stn_id)
