WITH named AS (SELECT *, normalized(vendor) AS name FROM bills WHERE amount > 0)
SELECT b.doc AS doc_number, b.vendor, b.bill_day, b.amount, count(*) AS twin_count,
  first(t.doc ORDER BY t.bill_day, t.doc) AS first_twin
FROM named b JOIN named t ON t.name = b.name AND t.amount = b.amount
  AND t.bill_day >= b.bill_day - 7 AND (t.bill_day, t.doc) < (b.bill_day, b.doc)
GROUP BY ALL
