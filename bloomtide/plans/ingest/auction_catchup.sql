-- uses: auction_walks, landed_auctions
WITH stored AS (
    SELECT market_id, sale_date AS date, count(*) AS stored_rows, sum(tot_qty) AS stored_qty
    FROM auction_results WHERE sale_date IS NOT NULL GROUP BY ALL
), fetched AS (
    SELECT market_id, base_date AS date, count(*) AS fetched_rows, coalesce(sum(tot_qty), 0) AS fetched_qty
    FROM landed_auctions GROUP BY ALL
), requested AS (
    SELECT DISTINCT market_id, base_date AS date, day_complete FROM auction_walks
)
SELECT market_id, date,
       CASE WHEN day_complete IS NULL THEN 'untouched'
            WHEN NOT day_complete THEN 'failed'
            WHEN fetched_rows IS NULL THEN 'empty'
            WHEN stored_rows IS NULL THEN 'added'
            ELSE 'replaced' END AS outcome,
       coalesce(fetched_rows, stored_rows, 0) AS row_count,
       coalesce(fetched_qty, stored_qty, 0)::BIGINT AS tot_qty
FROM requested LEFT JOIN fetched USING (market_id, date) FULL JOIN stored USING (market_id, date)
