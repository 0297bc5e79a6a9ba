-- Listed events that are significant for the flower trade, with their chart weight.
SELECT event_date, event_name, event_count * if(event_name = '졸업식', 5, 5000) AS weight
FROM event_list
WHERE event_name IS NOT NULL AND if(event_name = '졸업식', event_count >= 100, true)
