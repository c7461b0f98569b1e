SELECT vendor, max(txn_day) AS last_day, arg_max(so_far, txn_day) AS balance,
  first(txn_day ORDER BY so_far DESC, txn_day) AS peak_day, max(so_far) AS peak_balance
FROM (SELECT vendor, txn_day, sum(net) OVER (PARTITION BY vendor ORDER BY txn_day) AS so_far
      FROM reportable)
GROUP BY vendor
