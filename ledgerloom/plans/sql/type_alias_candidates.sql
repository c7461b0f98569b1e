WITH known AS (
  SELECT unnest(['bill payment', 'vendor prepayment', 'vendor prepayment application',
    'vendor bill', 'bill credit', 'item receipt', 'vendor credit', 'journal']) AS name),
-- DuckDB measures the distance in bytes, so each other character stands in as one byte.
nearest AS (
  SELECT canonical_type, name,
    levenshtein(regexp_replace(canonical_type, '[^ -~]', '?', 'g'), name)::INT AS distance
  FROM (SELECT DISTINCT canonical_type FROM typed), known WHERE distance <= 3
  QUALIFY row_number() OVER (PARTITION BY canonical_type ORDER BY distance, name) = 1),
respelt AS (
  SELECT canonical_type AS unknown_type, distance, name AS txn_type,
    txn_date, amount, gl_account, vendor_name, merch_type, category
  FROM typed LEFT JOIN nearest USING (canonical_type)
  WHERE is_kept AND canonical_type NOT IN (SELECT name FROM known))
SELECT unknown_type AS canonical_type, count(*) AS row_count, txn_type AS suggested_type, distance,
  count(*) FILTER (class_name != 'other') AS recovered_rows, sum(net) AS recovered_total
FROM typed_rows(respelt) GROUP BY unknown_type, txn_type, distance
