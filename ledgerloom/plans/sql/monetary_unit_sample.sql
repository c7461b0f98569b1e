-- In millionths, so that the division is exact.
SELECT *, (((running_total + 25000) * 1000000)::HUGEINT // 50000000000
  - ((running_total - abs(amount_value) + 25000) * 1000000)::HUGEINT // 50000000000)::BIGINT AS hits
FROM (SELECT line_id, vendor, txn_day, amount_value,
        sum(abs(amount_value)) OVER (ORDER BY txn_day, line_id) AS running_total
      FROM postings WHERE class_name = 'payment')
WHERE hits > 0
