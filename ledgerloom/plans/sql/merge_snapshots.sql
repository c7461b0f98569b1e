SELECT line_id, txn_date, amount, gl_account, txn_type, vendor_name, merch_type, category,
  min(snapshot_ts) OVER (PARTITION BY line_id) AS first_seen, snapshot_ts AS last_seen,
  next_ts IS NOT NULL AS is_deleted
FROM snapshot_lines JOIN stamps USING (snapshot_ts)
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY line_id)
