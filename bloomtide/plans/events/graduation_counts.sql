-- uses: graduations
SELECT date, count(event_name) AS event_count
FROM (SELECT range::DATE AS date FROM range(DATE '2022-01-01', DATE '2024-05-01', INTERVAL 1 DAY))
LEFT JOIN graduations USING (date)
GROUP BY date
