SELECT market_id, sale_date, count(*) AS row_count, sum(tot_amt)::BIGINT AS tot_amt,
       sum(tot_qty)::BIGINT AS tot_qty, sum(tot_amt) / nullif(sum(tot_qty), 0) AS price
FROM auction_results
WHERE sale_date IS NOT NULL
GROUP BY ALL
