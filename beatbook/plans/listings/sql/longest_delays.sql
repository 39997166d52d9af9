SELECT dr_no, (date_rptd - date_occ)::INTEGER AS delay_days,
    row_number() OVER (ORDER BY date_rptd - date_occ DESC, dr_no)::INTEGER AS rank
FROM reports WHERE delay_days IS NOT NULL QUALIFY rank <= 10
