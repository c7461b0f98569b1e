WITH days AS (
  SELECT normalized(vendor) AS vendor_key, txn_day, sum(payment) AS paid FROM postings GROUP BY ALL)
SELECT vendor_key, txn_day AS resumed_day,
  (txn_day - lag(txn_day) OVER (PARTITION BY vendor_key ORDER BY txn_day))::INT AS idle_days,
  (SELECT sum(paid) FROM days later
   WHERE later.vendor_key = d.vendor_key AND later.txn_day - d.txn_day BETWEEN 0 AND 29) AS payment
FROM days d WHERE vendor_key != '' QUALIFY idle_days >= 180
