WITH listed AS (
    SELECT DISTINCT office_code, school_code, true AS is_listed FROM school_roster
    WHERE office_code IS NOT NULL AND school_code IS NOT NULL
), reported AS (
    SELECT office_code, school_code, academic_year, true AS reports,
           bool_or(contains(event_name, '졸업식')) AS graduates
    FROM school_calendar
    WHERE office_code IS NOT NULL AND school_code IS NOT NULL AND academic_year IS NOT NULL
    GROUP BY office_code, school_code, academic_year
), school_years AS (
    SELECT *, unnest((SELECT list(DISTINCT academic_year) FROM reported)) AS academic_year
    FROM (SELECT office_code, school_code FROM listed UNION SELECT office_code, school_code FROM reported)
)
SELECT office_code, academic_year, count(is_listed) AS listed_schools,
       count(is_listed) FILTER (reports) AS reporting_schools,
       count(is_listed) FILTER (graduates) AS graduating_schools,
       count(reports) FILTER (is_listed IS NULL) AS unlisted_schools
FROM school_years
LEFT JOIN listed USING (office_code, school_code)
LEFT JOIN reported USING (office_code, school_code, academic_year)
GROUP BY ALL
