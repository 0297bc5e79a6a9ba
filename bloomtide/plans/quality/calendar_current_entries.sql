SELECT school_code, event_ymd, event_name, modified_at, event_detail, count(*) OVER entry AS versions
FROM school_calendar
WHERE school_code IS NOT NULL AND event_ymd IS NOT NULL AND event_name IS NOT NULL
WINDOW entry AS (PARTITION BY school_code, event_ymd, event_name)
QUALIFY row_number() OVER (entry ORDER BY modified_at DESC NULLS LAST, event_detail DESC NULLS LAST) = 1
