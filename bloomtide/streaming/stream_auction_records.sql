-- uses: auction_responses, auction_records
SELECT response_id, record_no, market_id, sale_date, item_name, tot_amt, tot_qty
FROM auction_records
JOIN (
    SELECT response_id, market_id FROM auction_responses WHERE records IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, base_date, flower_gubn, current_page
        ORDER BY fetched_at DESC, response_id DESC
    ) = 1
) USING (response_id)
