-- uses: landed_auctions
WITH both_sides AS (
    SELECT *, 1 AS stored, sale_date AS base_date FROM auction_results
    UNION ALL BY NAME
    SELECT *, 1 AS fetched FROM landed_auctions
), changed AS (
    SELECT DISTINCT market_id, base_date FROM both_sides
    GROUP BY market_id, base_date, sale_date, flower_gubn, item_name, variety_name, grade_name,
             max_amt, min_amt, tot_amt, tot_qty
    HAVING count(stored) <> count(fetched)
)
SELECT market_id, base_date AS date,
       count(stored) AS stored_rows,
       sum(stored * tot_amt)::BIGINT AS stored_amt, sum(stored * tot_qty)::BIGINT AS stored_qty,
       count(fetched) AS fetched_rows,
       sum(fetched * tot_amt)::BIGINT AS fetched_amt, sum(fetched * tot_qty)::BIGINT AS fetched_qty
FROM both_sides JOIN changed USING (market_id, base_date)
GROUP BY ALL
HAVING fetched_rows > 0
