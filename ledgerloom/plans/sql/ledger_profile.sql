WITH names AS (
  SELECT unnest(['txn_date', 'amount', 'gl_account', 'txn_type', 'vendor_name', 'merch_type',
    'category', 'doc_number', 'ref_doc', 'po_number', 'due_date', 'memo']) AS column_name),
cells AS (
  SELECT *, present(text) AS shown, count(*) OVER (PARTITION BY column_name, text) AS n
  FROM ap_ledger UNPIVOT INCLUDE NULLS (text FOR column_name IN (txn_date, amount, gl_account,
    txn_type, vendor_name, merch_type, category, doc_number, ref_doc, po_number, due_date, memo)))
SELECT column_name, count(line_id) - count(text) AS null_rows,
  count(text) - count(shown) AS token_rows, count(shown) AS present_rows,
  count(DISTINCT shown) AS distinct_values,
  count(*) FILTER (shown != stripped(shown)) AS padded_rows, max(length(shown))::INT AS max_length,
  any_value(shown ORDER BY n DESC, shown) AS top_value,
  coalesce(max(n) FILTER (shown IS NOT NULL), 0) AS top_rows
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name
