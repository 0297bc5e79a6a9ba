-- uses: graduations, sales
SELECT office_code, date_trunc('week', date)::DATE AS week_start, count(event_name) AS graduations,
       count(DISTINCT school_code) AS schools, coalesce(sum(tot_qty), 0)::BIGINT AS tot_qty,
       sum(tot_amt) / sum(tot_qty) AS price
FROM (
    SELECT office_code, date, event_name, school_code FROM graduations
    UNION ALL BY NAME
    SELECT office_code, sale_date AS date, tot_amt, tot_qty FROM sales JOIN markets USING (market_id)
)
WHERE office_code IS NOT NULL
GROUP BY ALL
