SELECT sale_month, days_late, count(*) AS row_count, max(share) AS landed_share
FROM (
    SELECT strftime(sale_date, '%Y-%m') AS sale_month,
           greatest(landed_at::DATE - sale_date, 0)::INT AS days_late,
           cume_dist() OVER (PARTITION BY sale_month ORDER BY days_late) AS share
    FROM auction_results WHERE sale_date IS NOT NULL
)
GROUP BY ALL
