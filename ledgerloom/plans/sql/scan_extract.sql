SELECT file_path, txn_date, amount, gl_account, txn_type, vendor_name, merch_type, category,
  doc_number, memo
FROM file_records WHERE state != 'overlong'
