SELECT event_date, event_name, event_count
FROM (
    SELECT event_date, event_name, event_count, 1 AS precedence FROM event_list
    UNION ALL
    SELECT event_date, '졸업식', event_count, 2 FROM graduation_history
)
WHERE event_count > 0
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY precedence, event_name, event_count DESC) = 1
