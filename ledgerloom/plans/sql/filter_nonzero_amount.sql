SELECT line_id, vendor_name, amount_value AS amount FROM typed WHERE amount_value != 0
