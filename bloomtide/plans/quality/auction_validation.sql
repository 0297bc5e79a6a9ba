SELECT market_id,
       CASE WHEN sale_date IS NULL THEN 'no_date'
            WHEN coalesce(trim(item_name, ' '), '') = '' THEN 'no_item'
            WHEN tot_amt IS NULL OR tot_qty IS NULL THEN 'no_total'
            WHEN tot_amt <= 0 OR tot_qty <= 0 THEN 'not_positive'
            WHEN min_amt > max_amt THEN 'swapped_bounds'
            WHEN tot_amt < min_amt::HUGEINT * tot_qty OR tot_amt > max_amt::HUGEINT * tot_qty
                THEN 'out_of_bounds'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count,
       count(*) FILTER (landed_at::DATE > sale_date) AS late_rows
FROM auction_results
GROUP BY ALL
