SELECT folder, vendor, file_name,
  sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM typed_records JOIN newest_files USING (folder, file_path)
WHERE is_reportable AND txn_day BETWEEN DATE '2025-08-18' AND DATE '2025-08-24' GROUP BY ALL
