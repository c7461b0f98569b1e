SELECT week_start, count(*) AS row_count, coalesce(sum(amount_value), 0) AS ledger_total,
  coalesce(sum(amount_value) FILTER (NOT is_kept), 0) AS not_kept,
  sum(if(is_kept AND vendor IS NULL, amount_value, 0)) AS no_vendor,
  sum(if(counts AND class_name = 'other', amount_value, 0)) AS unclassified,
  sum(if(counts, accrued_purchases, 0)) AS accrued_purchases,
  sum(if(counts, adjustments, 0)) AS adjustments,
  sum(if(counts, bill, 0)) AS bill, sum(if(counts, payment, 0)) AS payment
FROM (SELECT *, is_kept AND vendor IS NOT NULL AS counts FROM typed) GROUP BY week_start
