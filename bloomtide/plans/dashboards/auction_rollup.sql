-- uses: sales
SELECT CASE grouping(sale_month, flower_gubn, item_name)
           WHEN 7 THEN 'total' WHEN 5 THEN 'category' WHEN 4 THEN 'item'
           WHEN 3 THEN 'month' WHEN 1 THEN 'month_category' ELSE 'month_item' END AS grain,
       sale_month, flower_gubn, item_name, count(*) AS row_count, sum(tot_amt)::BIGINT AS tot_amt,
       sum(tot_qty)::BIGINT AS tot_qty, count(DISTINCT market_id) AS market_count,
       sum(tot_amt) / sum(tot_qty) AS price
FROM sales
GROUP BY ROLLUP (sale_month), ROLLUP (flower_gubn, item_name)
HAVING count(*) > 0
