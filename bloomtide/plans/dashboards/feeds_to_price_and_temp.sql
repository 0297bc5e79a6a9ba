-- uses: landed_auctions, weather_records, refreshed_stations
SELECT stn_id, tm AS date, avg_ta AS avg_temperature, amount / nullif(quantity, 0) AS avg_price_per_quantity
FROM weather_records
SEMI JOIN refreshed_stations USING (response_id)
JOIN (SELECT sale_date, sum(tot_amt) AS amount, sum(tot_qty) AS quantity FROM landed_auctions GROUP BY ALL)
    ON sale_date = tm
