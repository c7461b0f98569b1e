SELECT line_id, gl_account, txn_type, class_name = 'adjustments' AS is_adjustment FROM typed
