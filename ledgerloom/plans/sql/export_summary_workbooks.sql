SELECT fiscal_year, week_label AS sheet_name,
  (1 + row_number() OVER (PARTITION BY fiscal_year, week_label ORDER BY vendor))::INT AS row_index,
  vendor, round(sum(accrued_purchases), 2)::DECIMAL(38, 6) AS accrued_purchases,
  round(sum(adjustments), 2)::DECIMAL(38, 6) AS adjustments,
  round(sum(bill), 2)::DECIMAL(38, 6) AS bill, round(sum(payment), 2)::DECIMAL(38, 6) AS payment
FROM reportable JOIN calendar USING (week_start) GROUP BY fiscal_year, week_label, vendor
