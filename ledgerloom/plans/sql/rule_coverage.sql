SELECT account_code, canonical_type, class_name,
  fits_payment::INT + fits_accrued::INT + fits_bill::INT + fits_adjustments::INT > 1
    AS by_precedence,
  count(*) AS row_count, count(DISTINCT vendor) AS vendor_count,
  sum(amount_value) AS total, sum(abs(amount_value)) AS gross
FROM typed WHERE is_kept GROUP BY ALL
