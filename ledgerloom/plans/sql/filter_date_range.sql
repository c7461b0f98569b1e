SELECT line_id, txn_date, amount, gl_account, txn_type, vendor_name, merch_type, category
FROM typed WHERE txn_day BETWEEN DATE '2025-08-18' AND DATE '2025-08-24'
