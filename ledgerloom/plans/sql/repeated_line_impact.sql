SELECT vendor, week_start, count(*) AS surplus_rows,
  sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM (SELECT * FROM reportable QUALIFY row_number() OVER (PARTITION BY line_id) > 1) GROUP BY ALL
