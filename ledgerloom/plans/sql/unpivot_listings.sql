SELECT row_id, col_index, listing_id, vendor_name, fiscal_week,
  CASE WHEN fiscal_week <= year_length THEN period_of(fiscal_week) END AS fiscal_period, figure
FROM listing_cells
