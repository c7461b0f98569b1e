SELECT line_id, present(txn_date) AS txn_date, amount_value AS amount,
  present(gl_account) AS gl_account, present(txn_type) AS txn_type, vendor AS vendor_name,
  merch_type, category, doc AS doc_number, present(memo) AS memo
FROM typed WHERE is_kept
