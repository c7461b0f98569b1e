WITH ranked AS (
  SELECT line_id, vendor, account_code, txn_day, amount_value, row_number()
    OVER (PARTITION BY vendor, account_code, amount_value ORDER BY txn_day, line_id) AS n
  FROM postings WHERE class_name = 'adjustments')
SELECT * EXCLUDE (n) FROM ranked a
WHERE NOT EXISTS (
  SELECT 1 FROM ranked b WHERE b.vendor = a.vendor AND b.amount_value = -a.amount_value
    AND b.account_code IS NOT DISTINCT FROM a.account_code AND b.n = a.n)
