SELECT line_id, account_code, canonical_type, class_name,
  accrued_purchases, adjustments, bill, payment
FROM typed
