SELECT listing_id, coalesce(list_sort(list_distinct(outside)), []) AS outside_weeks,
  [w::INT FOR w IN range(1, 54)
   IF w BETWEEN list_min(weeks) AND list_max(weeks) AND w NOT IN weeks] AS skipped_weeks,
  [w::INT FOR w IN range(1, 54) IF len([v FOR v IN weeks IF v = w]) > 1] AS repeated_weeks,
  coalesce(list_sort(list_distinct(mislabelled)), []) AS wrong_period_weeks,
  coalesce([n FOR n IN range(1, len(weeks)) IF weeks[n] > weeks[n + 1]], []) = [] AS in_order
FROM (
  SELECT listing_id, list(fiscal_week) FILTER (NOT in_year) AS outside,
    list(fiscal_week ORDER BY col_index) FILTER (in_year) AS weeks,
    list(fiscal_week) FILTER (in_year AND claimed_period != period_of(fiscal_week)) AS mislabelled
  FROM (SELECT *, fiscal_week BETWEEN 1 AND year_length AS in_year FROM listing_headers)
  WHERE fiscal_week IS NOT NULL GROUP BY listing_id)
