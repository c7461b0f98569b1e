SELECT vendor, sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM reportable WHERE txn_day BETWEEN DATE '2025-08-18' AND DATE '2025-08-24'
GROUP BY vendor ORDER BY vendor LIMIT 5
