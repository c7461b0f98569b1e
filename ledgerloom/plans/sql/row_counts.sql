SELECT count(*) AS raw_rows,
  count(*) FILTER (amount_value != 0) AS nonzero_rows,
  count(*) FILTER (amount_value != 0 AND merch_type = 'Merch') AS merch_rows,
  count(*) FILTER (is_kept) AS kept_rows,
  count(txn_day) FILTER (is_kept) AS dated_rows,
  count(*) FILTER (is_kept AND week_start = DATE '2025-08-18') AS in_range_rows,
  count(*) FILTER (is_reportable AND week_start = DATE '2025-08-18') AS vendor_rows,
  count(*) FILTER (is_reportable AND week_start = DATE '2025-08-18' AND class_name != 'other')
    AS classified_rows
FROM typed
