SELECT listing_id, col_index, header, fiscal_week FROM listing_headers
