SELECT DISTINCT ON (line_id) line_id, txn_day, vendor, class_name, amount_value, entered_at
FROM typed WHERE is_kept
