-- Auction responses with their records, which are null if the response is unusable.
SELECT * EXCLUDE (body, items), if(json_type(items) = 'ARRAY', items -> '$[*]', NULL) AS records
FROM (
    SELECT *, if(http_status = 200 AND json_valid(body), body, NULL) -> '$.response.items' AS items
    FROM auction_pages
)
