WITH failures AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at) + INTERVAL 10 MINUTES
               AS after_quiet
    FROM (
        SELECT 'auction' AS feed, fetched_at, http_status FROM auction_pages
        UNION ALL SELECT 'weather', fetched_at, http_status FROM weather_pages
        UNION ALL SELECT 'calendar', fetched_at, http_status FROM calendar_pages
    )
    WHERE http_status IS DISTINCT FROM 200
), numbered AS (
    SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY feed ORDER BY fetched_at) AS outage
    FROM failures
)
SELECT feed, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS failures,
       count(*) - count(http_status) AS timeouts
FROM numbered
GROUP BY feed, outage
