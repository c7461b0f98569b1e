SELECT b.line_id AS bill_line_id, p.line_id AS payment_line_id, b.doc AS doc_number, b.vendor,
  b.amount_value AS bill_value, p.amount_value AS payment_value
FROM postings b LEFT JOIN postings p
  ON p.ref = b.doc AND p.class_name = 'payment' AND p.canonical_type = 'bill payment'
  AND p.entered_at BETWEEN b.entered_at AND b.entered_at + INTERVAL 60 DAYS
WHERE b.class_name = 'bill' AND b.canonical_type = 'vendor bill' AND b.doc IS NOT NULL
