-- uses: sales
SELECT item_name, grade_name, count(DISTINCT (variety_name, sale_month)) AS cells,
       sum(tot_qty)::BIGINT AS tot_qty, sum(tot_amt) / sum(tot_qty * cell_price) AS premium
FROM sales
JOIN (
    SELECT item_name, variety_name, sale_month, sum(tot_amt) / sum(tot_qty) AS cell_price
    FROM sales WHERE grade_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT grade_name) >= 2
) USING (item_name, variety_name, sale_month)
WHERE grade_name IS NOT NULL
GROUP BY ALL
