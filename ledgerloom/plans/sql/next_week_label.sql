SELECT listing_id, col_index, fiscal_week,
  CASE WHEN next_week <= year_length THEN label_of(next_week) END AS next_label
FROM (SELECT *, fiscal_week + 1 AS next_week FROM listing_headers)
