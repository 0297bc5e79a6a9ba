-- uses: sales, market_temperatures
SELECT market_id, count(DISTINCT sale_date) AS sale_days,
       count(DISTINCT sale_date) FILTER (temperature IS NULL) AS days_without_weather,
       sum(if(temperature IS NULL, tot_qty, 0)) / sum(tot_qty) AS qty_share_without_weather
FROM sales LEFT JOIN market_temperatures USING (market_id, sale_date)
GROUP BY ALL
