SELECT line_id,
  [reason FOR reason IN [
    CASE WHEN amount_value IS NULL THEN 'no_value' END,
    CASE WHEN txn_day IS NULL THEN 'no_day' END,
    CASE WHEN vendor IS NULL THEN 'no_vendor' END,
    CASE WHEN canonical_type IS NULL THEN 'no_type' END,
    CASE WHEN present(merch_type) IS NULL OR present(category) IS NULL THEN 'no_segment' END,
    CASE WHEN normalized(merch_type) = 'merch' AND merch_type != 'Merch' THEN 'near_merch' END,
    CASE WHEN normalized(category) = 'home services' AND folded(category) != 'home services'
      THEN 'near_category' END
  ] IF reason IS NOT NULL] AS reasons,
  present(txn_date) AS txn_date, present(amount) AS amount, present(gl_account) AS gl_account,
  present(txn_type) AS txn_type, vendor AS vendor_name, present(merch_type) AS merch_type,
  present(category) AS category
FROM typed WHERE reasons != []
