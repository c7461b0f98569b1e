SELECT grouping(merch_type, category, fiscal_year)::INT AS summed_over, merch_type, category,
  fiscal_year, count(*) AS row_count, count(DISTINCT vendor) AS vendor_count,
  sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM (SELECT * REPLACE (present(merch_type) AS merch_type, folded(category) AS category) FROM typed)
JOIN calendar USING (week_start)
WHERE vendor IS NOT NULL AND amount_value != 0
GROUP BY CUBE (merch_type, category, fiscal_year) HAVING count(*) > 0
