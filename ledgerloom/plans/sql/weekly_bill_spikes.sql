WITH weekly AS (SELECT vendor, week_start, sum(bill) AS bill FROM reportable GROUP BY ALL)
SELECT w.vendor, w.week_start, w.bill, sum(h.bill) AS history_total,
  (count(*) FILTER (h.bill > 0))::INT AS active_weeks,
  w.bill::DOUBLE / (history_total::DOUBLE / 13) AS ratio
FROM weekly w JOIN weekly h ON h.vendor = w.vendor AND w.week_start - h.week_start BETWEEN 7 AND 91
GROUP BY w.vendor, w.week_start, w.bill
HAVING active_weeks >= 6 AND history_total > 0 AND 13 * w.bill > 3 * history_total
