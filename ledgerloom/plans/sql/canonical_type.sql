SELECT line_id, txn_type, canonical_type FROM typed
