-- uses: sales
WITH months AS (
    SELECT market_id, item_name, sale_month, date_trunc('month', sale_date) AS first_day,
           sum(tot_qty)::BIGINT AS tot_qty, sum(tot_amt) / sum(tot_qty) AS price
    FROM sales GROUP BY ALL
)
SELECT m.market_id, m.item_name, m.sale_month, m.tot_qty, m.price, m.price / p.price AS month_ratio,
       m.price / y.price AS year_ratio, m.tot_qty / y.tot_qty AS qty_year_ratio
FROM months m
LEFT JOIN months p
    ON p.market_id = m.market_id AND p.item_name = m.item_name AND p.first_day = m.first_day - to_months(1)
LEFT JOIN months y
    ON y.market_id = m.market_id AND y.item_name = m.item_name AND y.first_day = m.first_day - to_months(12)
