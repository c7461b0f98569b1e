SELECT vendor, week_start, snapshot_ts,
  sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM snapshots WHERE is_reportable AND snapshot_ts = (SELECT max(snapshot_ts) FROM snapshots)
GROUP BY ALL
