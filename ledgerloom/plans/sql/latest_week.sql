SELECT listing_id,
  CASE WHEN latest_week IS NULL THEN 'no_week_header' WHEN next_week IS NULL THEN 'year_end'
    ELSE 'ok' END AS status,
  latest_week, next_week, period_of(next_week) AS next_period, label_of(next_week) AS next_label
FROM listing_progress
