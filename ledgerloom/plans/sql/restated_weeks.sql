WITH totals AS (
  SELECT snapshot_ts AS ts, vendor, week_start, sum(accrued_purchases) AS accrued,
    sum(adjustments) AS adjustments, sum(bill) AS bill, sum(payment) AS payment
  FROM snapshots WHERE is_reportable GROUP BY ALL)
SELECT snapshot_ts, vendor, week_start, previous_ts,
  coalesce(b.accrued, 0) - coalesce(a.accrued, 0) AS accrued_change,
  coalesce(b.adjustments, 0) - coalesce(a.adjustments, 0) AS adjustments_change,
  coalesce(b.bill, 0) - coalesce(a.bill, 0) AS bill_change,
  coalesce(b.payment, 0) - coalesce(a.payment, 0) AS payment_change
FROM (SELECT * FROM totals JOIN stamps ON ts = previous_ts) a
FULL JOIN (SELECT * FROM totals JOIN stamps ON ts = snapshot_ts) b
  USING (snapshot_ts, previous_ts, vendor, week_start)
WHERE week_start + 6 < previous_ts::DATE
  AND (accrued_change != 0 OR adjustments_change != 0 OR bill_change != 0 OR payment_change != 0)
