SELECT fiscal_year, fiscal_week, vendor, fiscal_period, week_label, week_start,
  sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM reportable JOIN calendar USING (week_start) GROUP BY ALL
