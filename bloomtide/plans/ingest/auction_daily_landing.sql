-- uses: landed_auctions
SELECT * FROM landed_auctions
