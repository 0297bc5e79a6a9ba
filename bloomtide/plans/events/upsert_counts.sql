-- uses: graduations, stored_counts
WITH recounted AS (
    SELECT date, count(event_name) AS event_count
    FROM (SELECT range::DATE AS date FROM range(DATE '2024-02-07', DATE '2024-03-01', INTERVAL 1 DAY))
    LEFT JOIN graduations USING (date)
    GROUP BY date
)
SELECT * FROM recounted
UNION ALL
SELECT * FROM stored_counts ANTI JOIN recounted USING (date)
