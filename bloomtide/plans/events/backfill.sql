-- uses: graduations, stored_counts
WITH recounted AS (
    SELECT date, count(event_name) AS event_count
    FROM (SELECT range::DATE AS date FROM range(DATE '2024-01-01', DATE '2024-05-01', INTERVAL 1 DAY))
    LEFT JOIN graduations USING (date)
    GROUP BY date
), history AS (
    SELECT * FROM recounted UNION ALL SELECT * FROM stored_counts ANTI JOIN recounted USING (date)
), listed AS (
    SELECT * FROM (
        SELECT event_date, event_name, event_count, 1 AS precedence FROM event_list
        UNION ALL
        SELECT date, '졸업식', event_count, 2 FROM history
    )
    WHERE event_count > 0
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY precedence, event_name, event_count DESC) = 1
)
SELECT coalesce(h.date, event_date) AS date, h.event_count AS graduation_count, event_name, l.event_count
FROM history h FULL JOIN listed l ON h.date IS NOT DISTINCT FROM event_date
