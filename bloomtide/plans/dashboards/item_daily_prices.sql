-- uses: sales
SELECT item_name, sale_date, quantity::BIGINT AS tot_qty, market_count, amount / quantity AS price,
       lag(amount / quantity) OVER days AS previous_price,
       sum(amount) OVER one_week / sum(quantity) OVER one_week AS price_7d,
       sum(amount) OVER four_weeks / sum(quantity) OVER four_weeks AS price_28d
FROM (
    SELECT item_name, sale_date, sum(tot_amt) AS amount, sum(tot_qty) AS quantity,
           count(DISTINCT market_id) AS market_count
    FROM sales GROUP BY ALL
)
WINDOW days AS (PARTITION BY item_name ORDER BY sale_date),
       one_week AS (PARTITION BY item_name ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY item_name ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING)
