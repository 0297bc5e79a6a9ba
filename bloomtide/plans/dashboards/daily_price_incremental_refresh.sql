SELECT market_id, sale_date,
       sum(tot_amt) FILTER (early) / nullif(sum(tot_qty) FILTER (early), 0) AS price_before,
       sum(tot_amt) / nullif(sum(tot_qty), 0) AS price,
       count(*) FILTER (NOT early) AS added_rows
FROM (SELECT *, landed_at < TIMESTAMP '2024-01-01' AS early FROM auction_results)
WHERE sale_date IS NOT NULL
GROUP BY ALL
