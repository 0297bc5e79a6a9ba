-- Each category of each market-day paged through from page 1. The last page has an outcome.
-- uses: auction_responses
WITH RECURSIVE latest AS (
    SELECT * FROM auction_responses
    QUALIFY row_number() OVER (
        PARTITION BY market_id, base_date, flower_gubn, current_page
        ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), walk AS (
    SELECT market_id, base_date, unnest([1, 2, 3, 4]) AS flower_gubn, 0 AS page,
           NULL::BIGINT AS response_id, NULL::BIGINT AS record_count, NULL::VARCHAR AS outcome
    FROM (SELECT DISTINCT market_id, base_date FROM auction_pages)
    UNION ALL
    SELECT w.market_id, w.base_date, w.flower_gubn, w.page + 1, p.response_id, len(p.records),
           CASE WHEN p.response_id IS NULL THEN 'missing'
                WHEN p.http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN p.records IS NULL THEN 'unreadable'
                WHEN len(p.records) < p.count_per_page THEN 'complete' END
    FROM walk w
    LEFT JOIN latest p ON p.market_id = w.market_id AND p.base_date = w.base_date
        AND p.flower_gubn = w.flower_gubn AND p.current_page = w.page + 1
    WHERE w.outcome IS NULL
)
SELECT *, bool_and(outcome = 'complete') OVER (PARTITION BY market_id, base_date) AS day_complete
FROM walk
WHERE page > 0
