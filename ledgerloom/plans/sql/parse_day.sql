SELECT line_id, txn_date, txn_day, due_date, due_day FROM typed
