-- Position 15 of a report is the 17th column here: the extract's name comes first.
SELECT day_split, count(*) AS crime_total FROM reports WHERE #17 = 'STREET'
GROUP BY day_split ORDER BY crime_total DESC, day_split
