-- uses: sales
SELECT item_name, week_start, count(*) AS market_count, min(price) AS low_price,
       median(price) AS median_price, max(price) AS high_price,
       first(market_id ORDER BY price, market_id) AS low_market_id,
       first(market_id ORDER BY price DESC, market_id) AS high_market_id
FROM (
    SELECT item_name, date_trunc('week', sale_date)::DATE AS week_start, market_id,
           sum(tot_amt) / sum(tot_qty) AS price
    FROM sales GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 2
