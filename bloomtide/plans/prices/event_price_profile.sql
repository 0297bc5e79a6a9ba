-- uses: sales, weighted_events
WITH pairs AS (
    SELECT event_name, item_name, (sale_date - event_date)::INT AS offset_days, tot_amt, tot_qty
    FROM (SELECT DISTINCT event_date, event_name FROM weighted_events)
    JOIN sales ON sale_date BETWEEN event_date - 28 AND event_date + 3
), quiet AS (
    SELECT event_name, item_name, sum(tot_amt) / sum(tot_qty) AS quiet_price
    FROM pairs WHERE offset_days <= -15 GROUP BY ALL
)
SELECT event_name, item_name, offset_days, sum(tot_qty)::BIGINT AS tot_qty,
       sum(tot_amt) / sum(tot_qty) AS price, sum(tot_amt) / sum(tot_qty) / max(quiet_price) AS uplift
FROM pairs LEFT JOIN quiet USING (event_name, item_name)
WHERE offset_days >= -7
GROUP BY ALL
