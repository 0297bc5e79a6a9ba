-- uses: dated_entries
SELECT keyword, date, count(*) AS entries,
       count(*) FILTER (contains(event_name, keyword)) AS exact_entries,
       count(DISTINCT school_code) AS schools
FROM (SELECT *, unnest(['졸업식', '입학식', '수료식', '스승의날']) AS keyword FROM dated_entries)
WHERE contains(regexp_replace(nfc_normalize(event_name), '[\t-\r\x{85}\p{Z}]', '', 'g'), keyword)
GROUP BY ALL
