WITH spans AS (
  SELECT fiscal_year, level, level_no::INT AS level_no,
    min(week_start) AS first_day, max(week_start) + 6 AS last_day
  FROM (SELECT *, unnest(['week', 'period', 'quarter', 'year']) AS level,
          unnest([fiscal_week, fiscal_period, ceil(fiscal_period / 3), 1]) AS level_no
        FROM calendar)
  GROUP BY ALL)
SELECT fiscal_year, level, level_no, first_day, last_day,
  count(DISTINCT vendor) FILTER (txn_day >= first_day) AS vendor_count,
  coalesce(sum(accrued_purchases) FILTER (txn_day >= first_day), 0) AS accrued_purchases,
  coalesce(sum(adjustments) FILTER (txn_day >= first_day), 0) AS adjustments,
  coalesce(sum(bill) FILTER (txn_day >= first_day), 0) AS bill,
  coalesce(sum(payment) FILTER (txn_day >= first_day), 0) AS payment,
  coalesce(sum(net), 0) AS net_to_date
FROM spans JOIN fiscal_years USING (fiscal_year)
LEFT JOIN reportable ON txn_day BETWEEN start_date AND last_day
GROUP BY ALL
