SELECT vendor AS "Vendor", sum(accrued_purchases) AS "Accrued Purchases",
  sum(adjustments) AS "Adjustments", sum(bill) AS "Bill", sum(payment) AS "Payment"
FROM reportable GROUP BY 1
