WITH runs AS (
  SELECT * EXCLUDE (snapshot_ts, n), min(snapshot_ts) AS valid_from, max(n) AS last_n
  FROM (SELECT l.*, n, n - row_number() OVER (
          PARTITION BY line_id, txn_date, amount, gl_account, txn_type, vendor_name, merch_type,
            category ORDER BY n) AS run
        FROM snapshot_lines l JOIN stamps USING (snapshot_ts))
  GROUP BY ALL)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY valid_from))::INT AS version_no,
  valid_from, next_ts AS valid_to,
  txn_date, amount, gl_account, txn_type, vendor_name, merch_type, category
FROM runs JOIN stamps ON n = last_n
