WITH winners AS (
  SELECT monday_of(day) - 7 AS week_start, max(snapshot_ts) AS snapshot_ts
  FROM (SELECT *, snapshot_ts::DATE AS day FROM stamps) GROUP BY ALL)
SELECT week_start, vendor, snapshot_ts,
  sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM snapshots JOIN winners USING (week_start, snapshot_ts) WHERE is_reportable GROUP BY ALL
