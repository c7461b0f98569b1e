SELECT line_id, amount, value_of(amount) AS amount_value FROM ap_ledger
