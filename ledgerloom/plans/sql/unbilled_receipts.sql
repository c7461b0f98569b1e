SELECT po AS po_number, min(vendor) AS vendor,
  CASE count(*) FILTER (canonical_type = 'item receipt')
    WHEN count(*) THEN 'unbilled' WHEN 0 THEN 'no_receipt' ELSE 'variance' END AS status,
  sum(if(canonical_type = 'item receipt', amount_value, 0)) AS received,
  sum(if(canonical_type = 'item receipt', 0, amount_value)) AS relieved,
  received + relieved AS open_accrual, (DATE '2025-08-24' - min(txn_day))::INT AS age_days
FROM postings WHERE class_name = 'accrued' AND po IS NOT NULL AND txn_day <= DATE '2025-08-24'
GROUP BY po HAVING open_accrual != 0
