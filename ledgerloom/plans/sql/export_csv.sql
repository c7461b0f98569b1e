SELECT line_id, present(txn_date) AS txn_date, amount_value AS amount,
  present(gl_account) AS gl_account, present(txn_type) AS txn_type, vendor AS vendor_name,
  merch_type, category, doc AS doc_number, ref AS ref_doc, po AS po_number,
  present(due_date) AS due_date, present(memo) AS memo, entered_at
FROM typed WHERE is_kept
