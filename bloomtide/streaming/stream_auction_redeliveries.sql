SELECT DISTINCT market_id, sale_date, flower_gubn, item_name, variety_name, grade_name,
       max_amt, min_amt, tot_amt, tot_qty
FROM auction_results
