SELECT stn_id, tm AS date, avg_ta AS avg_temperature, amount / nullif(quantity, 0) AS avg_price_per_quantity
FROM weather_days
JOIN (SELECT sale_date, sum(tot_amt) AS amount, sum(tot_qty) AS quantity FROM auction_results GROUP BY ALL)
    ON sale_date = tm
