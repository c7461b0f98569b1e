SELECT line_id, vendor, txn_day, accrued_purchases, adjustments, bill, payment FROM reportable
