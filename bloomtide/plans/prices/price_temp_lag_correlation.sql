-- uses: sales, market_temperatures
SELECT item_name, (p.sale_date - t.sale_date)::INT AS lag_days, count(*) AS pairs,
       if(min(temperature) < max(temperature) AND min(price) < max(price), corr(price, temperature), NULL)
           AS correlation,
       if(min(temperature) < max(temperature), regr_slope(price, temperature), NULL) AS slope
FROM (SELECT item_name, market_id, sale_date, sum(tot_amt) / sum(tot_qty) AS price FROM sales GROUP BY ALL) p
JOIN market_temperatures t ON t.market_id = p.market_id AND p.sale_date - t.sale_date BETWEEN 0 AND 7
GROUP BY ALL
HAVING count(*) >= 30
