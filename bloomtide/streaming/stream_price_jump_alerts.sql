-- uses: sales
SELECT *, lag(sale_date) OVER series AS previous_date, lag(price) OVER series AS previous_price
FROM (SELECT market_id, item_name, sale_date, sum(tot_amt) / sum(tot_qty) AS price FROM sales GROUP BY ALL)
WINDOW series AS (PARTITION BY market_id, item_name ORDER BY sale_date)
QUALIFY sale_date - previous_date <= 7 AND (price >= 2 * previous_price OR price <= previous_price / 2)
