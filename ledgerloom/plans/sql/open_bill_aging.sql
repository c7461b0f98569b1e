SELECT vendor, count(*) AS open_bills,
  sum(if(owed > 0 AND overdue <= 0, owed, 0)) AS not_due,
  sum(if(owed > 0 AND overdue BETWEEN 1 AND 30, owed, 0)) AS days_1_30,
  sum(if(owed > 0 AND overdue BETWEEN 31 AND 60, owed, 0)) AS days_31_60,
  sum(if(owed > 0 AND overdue BETWEEN 61 AND 90, owed, 0)) AS days_61_90,
  sum(if(owed > 0 AND overdue > 90, owed, 0)) AS days_over_90,
  sum(least(owed, 0)) AS overpaid
FROM (
  SELECT vendor, DATE '2025-08-24' - coalesce(due_day, bill_day) AS overdue,
    amount + (SELECT coalesce(sum(amount_value), 0) FROM postings p
              WHERE p.ref = b.doc AND txn_day <= DATE '2025-08-24'
                AND class_name IN ('payment', 'bill') AND canonical_type != 'vendor bill') AS owed
  FROM bills b WHERE amount > 0 AND bill_day <= DATE '2025-08-24')
WHERE owed != 0 GROUP BY vendor
