-- The records of the market-days that were fetched completely.
-- uses: auction_walks, auction_records
SELECT market_id, base_date, r.* EXCLUDE (response_id, record_no)
FROM auction_walks JOIN auction_records r USING (response_id)
WHERE day_complete
