SELECT stn_id, tm AS date, avg_ta AS avg_temp FROM weather_days
