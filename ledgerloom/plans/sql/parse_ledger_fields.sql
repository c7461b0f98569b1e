SELECT line_id, amount_value, coalesce(amount_value, 0) AS amount_or_zero, txn_day, account_code
FROM typed
