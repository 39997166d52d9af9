SELECT area, (start // 24 + 1)::INTEGER AS weekday, (start % 24)::INTEGER AS hour,
    count(*) FILTER (slot = start) AS incidents,
    count(*) FILTER ((slot - start + 168) % 168 < 8) AS shift_incidents
FROM (SELECT area, (isodow(date_occ) - 1) * 24 + clock_time[:2]::INTEGER AS slot FROM reports),
    range(168) hours (start)
WHERE area IS NOT NULL AND slot IS NOT NULL GROUP BY area, start
