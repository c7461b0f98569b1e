SELECT book_name, vendor_name, fiscal_week,
  first(stated ORDER BY saved_at DESC NULLS LAST, version DESC) AS figure,
  first(version ORDER BY saved_at DESC NULLS LAST, version DESC) AS listing_id,
  count(*) AS versions, count(DISTINCT stated) > 1 AS was_revised
FROM (SELECT book_name, vendor_name, fiscal_week, saved_at, listing_id AS version,
        sum(figure) AS stated
      FROM listing_cells JOIN week_listings USING (listing_id)
      WHERE vendor_name IS NOT NULL AND figure IS NOT NULL GROUP BY ALL)
GROUP BY ALL
