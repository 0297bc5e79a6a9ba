-- uses: graduations, stored_counts
SELECT date, count(entry) AS recount, max(in_history) AS history_count,
       max(event_count) FILTER (event_name = '졸업식') AS listed_count,
       count(*) FILTER (event_count > 0 AND event_name IS DISTINCT FROM '졸업식') > 0 AS other_event
FROM (
    SELECT date, 1 AS entry FROM graduations
    UNION ALL BY NAME SELECT date, event_count AS in_history FROM stored_counts
    UNION ALL BY NAME SELECT event_date AS date, event_name, event_count FROM event_list
)
WHERE date IS NOT NULL
GROUP BY date
HAVING coalesce(history_count, 0) <> recount OR coalesce(listed_count, 0) <> recount
