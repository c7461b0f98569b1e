WITH later AS (SELECT l.* FROM snapshot_lines l JOIN stamps USING (snapshot_ts) WHERE n > 1),
earlier AS (
  SELECT l.* REPLACE (next_ts AS snapshot_ts)
  FROM snapshot_lines l JOIN stamps USING (snapshot_ts) WHERE next_ts IS NOT NULL)
SELECT snapshot_ts, line_id,
  CASE WHEN a.line_id IS NULL THEN 'added' WHEN b.line_id IS NULL THEN 'removed'
    ELSE 'changed' END AS change,
  if(change != 'changed', [], [name FOR name IN [
    CASE WHEN a.txn_date IS DISTINCT FROM b.txn_date THEN 'txn_date' END,
    CASE WHEN a.amount IS DISTINCT FROM b.amount THEN 'amount' END,
    CASE WHEN a.gl_account IS DISTINCT FROM b.gl_account THEN 'gl_account' END,
    CASE WHEN a.txn_type IS DISTINCT FROM b.txn_type THEN 'txn_type' END,
    CASE WHEN a.vendor_name IS DISTINCT FROM b.vendor_name THEN 'vendor_name' END,
    CASE WHEN a.merch_type IS DISTINCT FROM b.merch_type THEN 'merch_type' END,
    CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END
  ] IF name IS NOT NULL]) AS changed_fields,
  a.amount_value AS old_value, b.amount_value AS new_value
FROM earlier a FULL JOIN later b USING (snapshot_ts, line_id)
WHERE change != 'changed' OR changed_fields != []
