-- uses: sales
SELECT market_id, sale_date, item_name, variety_name, grade_name, tot_amt, tot_qty, unit_price, median_price
FROM sales
JOIN (
    SELECT item_name, sale_month, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM sales GROUP BY ALL HAVING count(*) >= 10
) USING (item_name, sale_month)
WHERE unit_price > 4 * median_price OR unit_price < median_price / 4
