SELECT vendor AS "Vendor", sum(accrued_purchases) AS "Accrued Purchases",
  sum(adjustments) AS "Adjustments", sum(bill) AS "Bill", sum(payment) AS "Payment"
FROM snapshots
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM snapshots) AND is_reportable
  AND txn_day BETWEEN DATE '2025-08-18' AND DATE '2025-08-24'
GROUP BY 1 ORDER BY 1
