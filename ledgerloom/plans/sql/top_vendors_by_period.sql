SELECT fiscal_year, fiscal_period,
  (row_number() OVER (period ORDER BY bill DESC, vendor))::INT AS place, vendor, bill,
  bill::DOUBLE / (sum(bill) OVER period)::DOUBLE AS share
FROM (SELECT fiscal_year, fiscal_period, vendor, sum(bill) AS bill
      FROM reportable JOIN calendar USING (week_start) GROUP BY ALL)
WHERE bill > 0 WINDOW period AS (PARTITION BY fiscal_year, fiscal_period) QUALIFY place <= 10
