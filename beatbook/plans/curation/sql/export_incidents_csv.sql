SELECT year, count(*) AS row_count, count(DISTINCT dr_no) AS distinct_reports,
    min(date_rptd) AS first_date, max(date_rptd) AS last_date,
    coalesce(sum(vict_age), 0)::BIGINT AS age_sum,
    sum(length(concat(time_occ, crm_cd_desc, mocodes, premis_desc, location_text, cross_street)))::BIGINT
        AS text_chars
FROM reports GROUP BY year
