SELECT vendor, row_number() OVER ranked AS place, bill, sum(bill) OVER ranked AS cumulative_bill,
  cumulative_bill::DOUBLE / (sum(bill) OVER ())::DOUBLE AS cumulative_share,
  CASE WHEN 5 * (cumulative_bill - bill) < 4 * sum(bill) OVER () THEN 'A'
    WHEN 20 * (cumulative_bill - bill) < 19 * sum(bill) OVER () THEN 'B' ELSE 'C' END AS tier
FROM (SELECT vendor, sum(bill) AS bill FROM reportable GROUP BY vendor)
WHERE bill > 0 WINDOW ranked AS (ORDER BY bill DESC, vendor)
