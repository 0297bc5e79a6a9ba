-- uses: sales, market_temperatures
SELECT item_name, (floor(round(temperature, 6) / 5) * 5)::INT AS band_from,
       count(DISTINCT (market_id, sale_date)) AS market_days, sum(tot_qty)::BIGINT AS tot_qty,
       sum(tot_amt) / sum(tot_qty) AS price
FROM sales LEFT JOIN market_temperatures USING (market_id, sale_date)
GROUP BY ALL
