SELECT book_name, vendor_name, listing_id AS closed_listing_id, l.fiscal_year + 1 AS fiscal_year,
  coalesce(y.is_53_week, false) AS is_53_week, coalesce(sum(total), 0) AS prior_year_total,
  'Period 1- Week 1' AS new_header
FROM (SELECT DISTINCT ON (book_name) * FROM listing_progress
      ORDER BY saved_at DESC NULLS LAST, listing_id DESC) l
JOIN listing_rows USING (listing_id)
LEFT JOIN (SELECT row_id, sum(figure) AS total FROM listing_cells WHERE fiscal_week >= 1 GROUP BY ALL)
  USING (row_id)
LEFT JOIN fiscal_years y ON y.fiscal_year = l.fiscal_year + 1
WHERE l.fiscal_year IS NOT NULL AND latest_week = if(l.is_53_week, 53, 52)
GROUP BY ALL
