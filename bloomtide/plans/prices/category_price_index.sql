-- uses: sales
WITH products AS (
    SELECT flower_gubn, sale_month, to_json([item_name, variety_name, grade_name]) AS product,
           sum(tot_amt) AS amount, sum(tot_qty) AS quantity,
           dense_rank() OVER (PARTITION BY flower_gubn ORDER BY sale_month) AS step
    FROM sales WHERE flower_gubn IS NOT NULL GROUP BY flower_gubn, sale_month, product
), links AS (
    SELECT n.flower_gubn, n.sale_month, count(p.product) AS matched_products,
           coalesce(sum(n.amount / n.quantity * p.quantity) / sum(p.amount), 1) AS link
    FROM products n
    LEFT JOIN products p ON p.flower_gubn = n.flower_gubn AND p.product = n.product AND p.step = n.step - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY flower_gubn ORDER BY sale_month) AS price_index FROM links
