SELECT income_end, rank, zip_code, income FROM extreme_incomes
UNION ALL
SELECT 'lowest_with_missing',
    row_number() OVER (ORDER BY income NULLS FIRST, zip_code NULLS LAST)::INTEGER AS rank,
    zip_code, income
FROM income_rows QUALIFY rank <= 3
