SELECT line_id, normalized(txn_type) AS txn_type, normalized(vendor_name) AS vendor_name,
  normalized(category) AS category, normalized(memo) AS memo
FROM ap_ledger
