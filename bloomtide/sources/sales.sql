-- Auction rows that are real sales, with their unit price and month.
SELECT *, tot_amt / tot_qty AS unit_price, strftime(sale_date, '%Y-%m') AS sale_month
FROM auction_results
WHERE sale_date IS NOT NULL AND item_name IS NOT NULL AND tot_amt > 0 AND tot_qty > 0
