SELECT b.vendor, count(*) AS payments, count(*) FILTER (txn_day > b.due_day) AS late_payments,
  sum((txn_day - bill_day) * -amount_value)::DOUBLE / sum(-amount_value)::DOUBLE AS weighted_days,
  median(txn_day - bill_day)::DOUBLE AS median_days
FROM postings p JOIN bills b ON p.ref = b.doc
WHERE class_name = 'payment' AND canonical_type = 'bill payment' AND amount_value < 0
GROUP BY b.vendor
