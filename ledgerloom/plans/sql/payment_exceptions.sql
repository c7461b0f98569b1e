WITH payments AS (
  SELECT line_id, vendor, ref, amount_value,
    -sum(amount_value) OVER (PARTITION BY ref ORDER BY txn_day, line_id) AS paid,
    row_number() OVER (PARTITION BY ref, amount_value ORDER BY txn_day, line_id) AS nth
  FROM postings
  WHERE class_name = 'payment' AND canonical_type = 'bill payment' AND amount_value < 0
    AND ref IS NOT NULL)
SELECT line_id, p.vendor, ref AS ref_doc, amount_value,
  [finding FOR finding IN [
    if(known IS NULL, 'unknown_document', NULL),
    if(known IS NOT NULL AND b.doc IS NULL, 'not_a_bill', NULL),
    if(normalized(p.vendor) != normalized(b.vendor), 'other_vendor', NULL),
    if(paid > b.amount, 'overpaid', NULL),
    if(paid > b.amount AND nth > 1, 'paid_twice', NULL)] IF finding IS NOT NULL] AS findings,
  CASE WHEN b.doc IS NOT NULL THEN greatest(paid - b.amount, 0) END AS excess
FROM payments p
LEFT JOIN bills b ON b.doc = p.ref
LEFT JOIN (SELECT DISTINCT doc_number AS known FROM ap_ledger) ON known = p.ref
WHERE findings != []
