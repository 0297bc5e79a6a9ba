WITH lots AS (
    SELECT market_id, sale_date, item_name, variety_name, grade_name,
           abs(tot_amt) AS amount, abs(tot_qty) AS quantity,
           count(*) FILTER (tot_amt < 0) AS cancellations,
           least(count(*) FILTER (tot_amt < 0), count(*) FILTER (tot_amt > 0)) AS matched
    FROM auction_results
    WHERE sale_date IS NOT NULL AND item_name IS NOT NULL AND sign(tot_amt) * sign(tot_qty) = 1
    GROUP BY ALL
)
SELECT market_id, strftime(sale_date, '%Y-%m') AS sale_month,
       sum(cancellations)::BIGINT AS cancellations, sum(matched)::BIGINT AS matched,
       sum(matched * amount)::BIGINT AS cancelled_amt, sum(matched * quantity)::BIGINT AS cancelled_qty
FROM lots
WHERE cancellations > 0
GROUP BY ALL
