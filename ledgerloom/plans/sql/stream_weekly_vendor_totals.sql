SELECT vendor, week_start, count(*) AS row_count,
  sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM reportable WHERE entered_at < (week_start + 35)::TIMESTAMP GROUP BY ALL
