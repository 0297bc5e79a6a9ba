-- uses: sales
SELECT sale_month, flower_gubn,
       row_number() OVER (board ORDER BY amount DESC, item_name, variety_name)::INT AS place,
       item_name, variety_name, amount::BIGINT AS tot_amt, amount / quantity AS price,
       amount / sum(amount) OVER board AS share
FROM (
    SELECT sale_month, flower_gubn, item_name, variety_name, sum(tot_amt) AS amount, sum(tot_qty) AS quantity
    FROM sales WHERE flower_gubn IS NOT NULL AND variety_name IS NOT NULL GROUP BY ALL
)
WINDOW board AS (PARTITION BY sale_month, flower_gubn)
QUALIFY place <= 10
