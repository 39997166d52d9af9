SELECT code, count(*) AS incidents
FROM (SELECT unnest(list_distinct(string_split(mocodes, ' '))) AS code FROM raw)
WHERE code != '' GROUP BY code
