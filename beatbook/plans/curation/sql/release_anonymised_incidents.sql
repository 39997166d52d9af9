WITH traits AS (
    SELECT dr_no, year(date_occ)::INTEGER AS year, month(date_occ)::INTEGER AS month, area,
        rpt_dist_no, CASE WHEN vict_age BETWEEN 1 AND 120 THEN vict_age // 10 * 10 END AS age_band,
        vict_sex, vict_descent, crm_cd
    FROM reports
),
-- A row's level counts the groupings in which it had too little company.
after_0 AS (
    SELECT *, (count(DISTINCT dr_no) OVER (
        PARTITION BY year, month, area, rpt_dist_no, age_band, vict_sex, vict_descent) < 5)::INTEGER AS level
    FROM traits
),
after_1 AS (
    SELECT * REPLACE (level + (level = 1 AND count(DISTINCT dr_no) OVER (
        PARTITION BY level, year, month, area, age_band, vict_sex, vict_descent) < 5)::INTEGER AS level)
    FROM after_0
),
after_2 AS (
    SELECT * REPLACE (level + (level = 2 AND count(DISTINCT dr_no) OVER (
        PARTITION BY level, year, area, age_band, vict_sex, vict_descent) < 5)::INTEGER AS level)
    FROM after_1
),
after_3 AS (
    SELECT * REPLACE (level + (level = 3 AND count(DISTINCT dr_no) OVER (
        PARTITION BY level, year, age_band, vict_sex, vict_descent) < 5)::INTEGER AS level)
    FROM after_2
),
after_4 AS (
    SELECT * REPLACE (level + (level = 4 AND count(DISTINCT dr_no) OVER (
        PARTITION BY level, year) < 5)::INTEGER AS level)
    FROM after_3
)
SELECT level, year, CASE WHEN level < 2 THEN month END AS month,
    CASE WHEN level < 3 THEN area END AS area, CASE WHEN level < 1 THEN rpt_dist_no END AS rpt_dist_no,
    CASE WHEN level < 4 THEN age_band END AS age_band, CASE WHEN level < 4 THEN vict_sex END AS vict_sex,
    CASE WHEN level < 4 THEN vict_descent END AS vict_descent, crm_cd
FROM after_4 WHERE level < 5
