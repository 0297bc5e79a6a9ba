-- uses: sales
WITH RECURSIVE months AS (
    SELECT item_name, sale_month, sum(tot_amt) / sum(tot_qty) AS price FROM sales GROUP BY ALL
), linked AS (
    SELECT a.item_name AS source, b.item_name AS target
    FROM months a JOIN months b ON a.sale_month = b.sale_month AND a.item_name <> b.item_name
    GROUP BY ALL
    HAVING count(*) >= 12 AND min(a.price) < max(a.price) AND min(b.price) < max(b.price)
        AND corr(a.price, b.price) >= 0.8
), reachable AS (
    SELECT item_name, item_name AS reached FROM months
    UNION
    SELECT item_name, target FROM reachable JOIN linked ON source = reached
)
SELECT item_name, min(reached) AS group_name, count(*) AS group_size, count(source) AS links
FROM reachable LEFT JOIN linked ON source = item_name AND target = reached
GROUP BY item_name
