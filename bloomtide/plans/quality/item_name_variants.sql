SELECT item_name,
       first_value(item_name) OVER (
           PARTITION BY regexp_replace(nfc_normalize(item_name), '[\t-\r\x{85}\p{Z}]', '', 'g')
           ORDER BY row_count DESC, item_name
       ) AS usual_name,
       row_count
FROM (SELECT item_name, count(*) AS row_count FROM auction_results GROUP BY ALL)
QUALIFY item_name <> usual_name
