WITH medians AS (
  SELECT vendor, class_name, list_sort(list(abs(amount_value)))[(count(*) + 1) // 2] AS median_size
  FROM postings GROUP BY ALL HAVING count(*) >= 10),
spreads AS (
  SELECT vendor, class_name, median_size,
    list_sort(list(abs(abs(amount_value) - median_size)))[(count(*) + 1) // 2] AS spread
  FROM postings JOIN medians USING (vendor, class_name) GROUP BY ALL)
SELECT line_id, vendor, class_name, amount_value, median_size, spread::DECIMAL(28, 6) AS spread
FROM postings JOIN spreads USING (vendor, class_name)
WHERE spread > 0 AND abs(amount_value) > median_size + 20 * spread
