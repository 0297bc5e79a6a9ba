-- uses: graduations
SELECT office_code, academic_year, school_level, count(*) AS entries, min(date) AS first_date,
       list(date ORDER BY date)[(count(*) + 1) // 2] AS median_date, max(date) AS last_date,
       first(date ORDER BY that_day DESC, date) AS peak_date, max(that_day) / count(*) AS peak_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY office_code, academic_year, school_level, date) AS that_day
    FROM graduations
)
GROUP BY ALL
