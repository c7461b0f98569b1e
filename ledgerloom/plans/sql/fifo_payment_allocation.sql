WITH laid_out AS (
  SELECT line_id, vendor, txn_day, class_name,
    sum(abs(amount_value)) OVER (PARTITION BY vendor, class_name ORDER BY txn_day, line_id) AS high,
    high - abs(amount_value) AS low
  FROM postings WHERE bill > 0 OR payment < 0)
SELECT p.line_id AS payment_line_id, c.line_id AS charge_line_id, p.vendor,
  least(p.high, c.high) - greatest(p.low, c.low) AS allocated,
  (p.txn_day - c.txn_day)::INT AS days_between
FROM laid_out p JOIN laid_out c ON p.vendor = c.vendor AND p.low < c.high AND c.low < p.high
WHERE p.class_name = 'payment' AND c.class_name = 'bill'
