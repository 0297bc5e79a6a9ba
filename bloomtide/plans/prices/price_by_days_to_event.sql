-- uses: sales, weighted_events
WITH next_events AS (
    SELECT sale_date, event_name, (event_date - sale_date)::INT AS days_ahead
    FROM (SELECT DISTINCT sale_date FROM sales)
    JOIN weighted_events ON event_date BETWEEN sale_date AND sale_date + 14
    QUALIFY row_number() OVER (PARTITION BY sale_date ORDER BY event_date, event_name) = 1
)
SELECT market_id, event_name, days_ahead, count(*) AS row_count, sum(tot_qty)::BIGINT AS tot_qty,
       sum(tot_amt) / sum(tot_qty) AS price
FROM sales LEFT JOIN next_events USING (sale_date)
GROUP BY ALL
