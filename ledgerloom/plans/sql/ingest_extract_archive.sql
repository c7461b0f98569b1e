SELECT folder, snapshot_ts, txn_day, amount_value, account_code, canonical_type, class_name, vendor,
  is_kept
FROM typed_records
