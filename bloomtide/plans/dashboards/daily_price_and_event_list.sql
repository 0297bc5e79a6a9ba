-- uses: weighted_events
SELECT date, tot_amt, tot_qty, event_name, weight AS modified_event_count
FROM (SELECT sale_date AS date, tot_qty, sum(tot_amt)::BIGINT AS tot_amt FROM auction_results GROUP BY ALL)
FULL JOIN (SELECT event_date AS date, * FROM weighted_events WHERE date < DATE '2024-01-14') USING (date)
