-- Calendar entries whose date is a real day of eight digits.
SELECT *, try_strptime(event_ymd, '%Y%m%d')::DATE AS date
FROM school_calendar
WHERE regexp_full_match(event_ymd, '[0-9]{8}') AND date >= DATE '0001-01-01'
