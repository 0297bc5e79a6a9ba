-- Dated calendar entries that mention a graduation.
-- uses: dated_entries
SELECT * FROM dated_entries WHERE contains(event_name, '졸업식')
