-- The stored history's first line for each date.
SELECT event_date AS date, event_count
FROM graduation_history
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY line_no) = 1
