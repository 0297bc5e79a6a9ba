-- uses: auction_walks
SELECT market_id, base_date, flower_gubn, max(outcome) AS outcome, max(page) AS last_page,
       coalesce(sum(record_count), 0)::BIGINT AS record_count,
       coalesce(max(responses), 0) - count(response_id) AS unused_responses
FROM auction_walks
LEFT JOIN (SELECT market_id, base_date, flower_gubn, count(*) AS responses FROM auction_pages GROUP BY ALL)
    USING (market_id, base_date, flower_gubn)
GROUP BY ALL
