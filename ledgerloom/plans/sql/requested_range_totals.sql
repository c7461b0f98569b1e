WITH requests AS (
  SELECT request_id, day_of(start_text) AS first_day, day_of(end_text) AS last_day,
    coalesce(merch_value, 'Merch') AS wanted_merch,
    lower(coalesce(category_value, 'Home Services')) AS wanted_category
  FROM report_requests)
SELECT request_id, vendor,
  sum(accrued_purchases) AS accrued_purchases, sum(adjustments) AS adjustments,
  sum(bill) AS bill, sum(payment) AS payment
FROM typed JOIN requests
  ON coalesce(present(merch_type), '') = wanted_merch
  AND coalesce(folded(category), '') = wanted_category AND txn_day BETWEEN first_day AND last_day
WHERE vendor IS NOT NULL AND amount_value != 0 GROUP BY ALL
