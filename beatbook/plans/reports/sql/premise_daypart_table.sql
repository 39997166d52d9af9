SELECT *, ['morning', 'afternoon', 'evening', 'night'][list_position(
    [morning, afternoon, evening, night], greatest(morning, afternoon, evening, night))] AS busiest
FROM (
    SELECT premis_desc,
        count(*) FILTER (day_split = 'morning') AS morning,
        count(*) FILTER (day_split = 'afternoon') AS afternoon,
        count(*) FILTER (day_split = 'evening') AS evening,
        count(*) FILTER (day_split = 'night') AS night,
        count(*) AS crime_total
    FROM reports GROUP BY premis_desc
)
