SELECT victim_descent, vict_sex, count(*) AS victims, count(age) AS known_ages,
    count(*) FILTER (age < 18) AS minors, count(*) FILTER (age >= 65) AS seniors,
    avg(age) AS mean_age, median(age) AS median_age
FROM (SELECT *, IF(vict_age BETWEEN 1 AND 120, vict_age, NULL) AS age FROM reports)
WHERE victim_descent IS NOT NULL GROUP BY ALL
