SELECT line_id, amount, coalesce(value_of(amount), 0) AS amount_or_zero FROM ap_ledger
