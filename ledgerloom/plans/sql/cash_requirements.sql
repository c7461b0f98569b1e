SELECT if(due <= DATE '2025-08-24', DATE '2025-08-25', monday_of(due)) AS week_start, vendor,
  count(*) AS open_bills, sum(owed) AS amount_due,
  sum(if(due <= DATE '2025-08-24', owed, 0)) AS already_due,
  sum(sum(owed)) OVER (PARTITION BY week_start) AS week_total
FROM (
  SELECT vendor, coalesce(due_day, bill_day) AS due,
    amount + (SELECT coalesce(sum(amount_value), 0) FROM postings p
              WHERE p.ref = b.doc AND txn_day <= DATE '2025-08-24'
                AND class_name IN ('payment', 'bill') AND canonical_type != 'vendor bill') AS owed
  FROM bills b WHERE amount > 0 AND bill_day <= DATE '2025-08-24')
WHERE owed > 0 GROUP BY 1, 2
