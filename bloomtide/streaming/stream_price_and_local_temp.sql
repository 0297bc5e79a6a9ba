-- uses: market_temperatures
SELECT market_id, sale_date AS date, temperature AS avg_temperature,
       sum(tot_amt) / nullif(sum(tot_qty), 0) AS avg_price_per_quantity
FROM auction_results JOIN market_temperatures USING (market_id, sale_date)
GROUP BY ALL
