SELECT listing_id, col_index, fiscal_week,
  CASE WHEN fiscal_week <= year_length THEN period_of(fiscal_week) END AS fiscal_period
FROM listing_headers
