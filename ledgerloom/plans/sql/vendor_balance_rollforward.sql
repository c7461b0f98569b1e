WITH periods AS (
  SELECT fiscal_year, fiscal_period, min(week_start) AS first_day, max(week_start) + 6 AS last_day
  FROM calendar GROUP BY ALL HAVING first_day <= DATE '2025-08-24')
SELECT vendor, fiscal_year, fiscal_period,
  coalesce(sum(net) FILTER (txn_day < first_day), 0) AS opening,
  coalesce(sum(accrued_purchases) FILTER (txn_day >= first_day), 0) AS accrued_purchases,
  coalesce(sum(adjustments) FILTER (txn_day >= first_day), 0) AS adjustments,
  coalesce(sum(bill) FILTER (txn_day >= first_day), 0) AS bill,
  coalesce(sum(payment) FILTER (txn_day >= first_day), 0) AS payment,
  sum(net) AS closing
FROM reportable JOIN periods ON txn_day <= last_day
WHERE txn_day <= DATE '2025-08-24' AND week_start IN (SELECT week_start FROM calendar)
GROUP BY ALL
