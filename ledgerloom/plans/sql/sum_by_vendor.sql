SELECT vendor, sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM typed WHERE vendor IS NOT NULL GROUP BY vendor
