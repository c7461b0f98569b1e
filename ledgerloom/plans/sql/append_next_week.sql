SELECT row_id, listing_id, vendor_name, label_of(next_week) AS new_header,
  list_append(l.headers, new_header) AS headers,
  list_append(list_resize(coalesce(r.cells, []), len(l.headers)), NULL) AS cells
FROM listing_rows r JOIN listing_progress l USING (listing_id) WHERE next_week IS NOT NULL
