WITH lines AS (SELECT * FROM postings WHERE account_code = 13150 AND txn_day <= DATE '2025-08-24')
SELECT doc AS doc_number, vendor, paid_day, prepaid, coalesce(used, 0) AS applied,
  prepaid + applied AS remaining, last_applied
FROM (SELECT doc, min(vendor) AS vendor, min(txn_day) AS paid_day, sum(amount_value) AS prepaid
      FROM lines WHERE canonical_type = 'vendor prepayment' AND doc IS NOT NULL GROUP BY doc)
LEFT JOIN (SELECT ref, sum(amount_value) AS used, max(txn_day) AS last_applied
           FROM lines WHERE canonical_type = 'vendor prepayment application' GROUP BY ref)
  ON ref = doc
WHERE remaining != 0
