SELECT row_number() OVER (ORDER BY date_occ NULLS LAST, clock_time NULLS LAST, dr_no) AS seq_no,
    date_occ AS occurred_date, clock_time AS occurred_time, dr_no
FROM reports
