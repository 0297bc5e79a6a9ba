-- uses: market_temperatures, graduations, weighted_events
WITH market_days AS (
    SELECT market_id, office_code,
           unnest(range(DATE '2022-01-01', DATE '2024-03-01', INTERVAL 1 DAY))::DATE AS sale_date
    FROM markets
), trade AS (
    SELECT market_id, sale_date, sum(tot_amt) AS amount, sum(tot_qty) AS quantity
    FROM auction_results GROUP BY ALL
), ceremonies AS (
    SELECT office_code, date AS sale_date, count(*) AS entries FROM graduations GROUP BY ALL
), weights AS (
    SELECT event_date AS sale_date, sum(weight) AS weight FROM weighted_events GROUP BY ALL
)
SELECT market_id, sale_date AS date, coalesce(amount, 0)::BIGINT AS tot_amt,
       coalesce(quantity, 0)::BIGINT AS tot_qty, amount / nullif(quantity, 0) AS price,
       temperature AS avg_temp, coalesce(entries, 0) AS graduations,
       coalesce(weight, 0)::BIGINT AS event_weight
FROM market_days
LEFT JOIN trade USING (market_id, sale_date)
LEFT JOIN market_temperatures USING (market_id, sale_date)
LEFT JOIN ceremonies USING (office_code, sale_date)
LEFT JOIN weights USING (sale_date)
