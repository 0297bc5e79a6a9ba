-- uses: auction_walks
WITH complete AS (
    SELECT market_id, base_date, flower_gubn, sum(record_count) AS records
    FROM auction_walks GROUP BY ALL HAVING max(outcome) = 'complete'
)
SELECT market_id, base_date, count(flower_gubn)::INT AS complete_categories,
       count(flower_gubn) = 4 AS is_ready, coalesce(sum(records), 0)::BIGINT AS record_count, responses
FROM (SELECT market_id, base_date, count(*) AS responses FROM auction_pages GROUP BY ALL)
LEFT JOIN complete USING (market_id, base_date)
GROUP BY ALL
