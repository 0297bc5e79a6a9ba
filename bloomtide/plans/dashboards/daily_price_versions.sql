WITH known AS (
    SELECT DISTINCT market_id, sale_date, landed_at::DATE AS valid_from,
           (sum(tot_amt) OVER so_far)::BIGINT AS tot_amt, (sum(tot_qty) OVER so_far)::BIGINT AS tot_qty
    FROM auction_results
    WHERE sale_date IS NOT NULL
    WINDOW so_far AS (PARTITION BY market_id, sale_date ORDER BY landed_at::DATE)
), versions AS (
    SELECT * FROM known
    QUALIFY [tot_amt, tot_qty]
        IS DISTINCT FROM lag([tot_amt, tot_qty]) OVER (PARTITION BY market_id, sale_date ORDER BY valid_from)
)
SELECT market_id, sale_date, valid_from,
       lead(valid_from) OVER (PARTITION BY market_id, sale_date ORDER BY valid_from) AS valid_to,
       tot_amt, tot_qty, tot_amt / nullif(tot_qty, 0) AS price
FROM versions
