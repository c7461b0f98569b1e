SELECT row_id, listing_id, vendor_name, week_label AS new_header,
  CASE WHEN vendor_name IS NOT NULL THEN (
    SELECT coalesce(sum(amount_value), 0) FROM reportable p
    WHERE p.vendor = r.vendor_name AND p.week_start = c.week_start AND p.class_name = l.class_name)
  END AS figure
FROM listing_rows r JOIN listing_progress l USING (listing_id)
JOIN calendar c ON c.fiscal_year = l.fiscal_year AND c.fiscal_week = next_week
WHERE class_name IN ('accrued', 'adjustments', 'bill', 'payment')
