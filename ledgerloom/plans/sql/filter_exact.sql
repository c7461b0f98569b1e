SELECT line_id, txn_date, amount, gl_account, txn_type, vendor_name, merch_type, category
FROM ap_ledger WHERE merch_type = 'Merch'
