-- The mean finite temperature at each market's station on each day.
SELECT market_id, tm AS sale_date, avg(avg_ta) AS temperature
FROM markets JOIN weather_days USING (stn_id)
WHERE tm IS NOT NULL AND isfinite(avg_ta)
GROUP BY ALL
