WITH market_days AS (
    SELECT DISTINCT market_id, sale_date FROM auction_results WHERE sale_date IS NOT NULL
), traded AS (
    SELECT market_id, isodow(sale_date) AS weekday, count(*) AS days FROM market_days GROUP BY ALL
), gaps AS (
    SELECT market_id, sale_date AS last_seen,
           lead(sale_date) OVER (PARTITION BY market_id ORDER BY sale_date) AS next_seen
    FROM market_days
), silent_days AS (
    SELECT gaps.*, isodow(sale_date) AS weekday
    FROM gaps JOIN (SELECT DISTINCT sale_date FROM market_days)
      ON sale_date > last_seen AND sale_date < coalesce(next_seen, 'infinity')
)
SELECT market_id, last_seen, next_seen, count(*) AS missed_days
FROM silent_days
LEFT JOIN traded USING (market_id, weekday)
JOIN (SELECT market_id, max(days) AS busiest FROM traded GROUP BY ALL) USING (market_id)
WHERE 2 * (coalesce(days, 0) + 1) > busiest
GROUP BY ALL
HAVING count(*) >= 3
