SELECT vendor,
  CASE WHEN min(fiscal_year) = 2025 THEN 'new' WHEN max(fiscal_year) = 2024 THEN 'lost'
    ELSE 'continuing' END AS status,
  sum(if(fiscal_year = 2024, bill, 0)) AS prior_bill,
  sum(if(fiscal_year = 2025, bill, 0)) AS current_bill,
  sum(if(fiscal_year = 2024, payment, 0)) AS prior_payment,
  sum(if(fiscal_year = 2025, payment, 0)) AS current_payment,
  (current_bill - prior_bill)::DOUBLE / nullif(abs(prior_bill), 0)::DOUBLE AS bill_growth
FROM reportable JOIN calendar USING (week_start)
WHERE fiscal_year IN (2024, 2025) AND fiscal_week <= 29 GROUP BY vendor
