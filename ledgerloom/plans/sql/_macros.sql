-- How single values are read. Each macro takes one column, and may use those above it.

CREATE MACRO present(x) AS
  CASE WHEN x NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
    '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN x END;

CREATE MACRO stripped(x) AS
  regexp_replace(x, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g');

CREATE MACRO folded(x) AS
  CASE WHEN present(x) IS NOT NULL THEN lower(stripped(x)) END;

CREATE MACRO normalized(x) AS
  regexp_replace(folded(x), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g');

CREATE MACRO value_of(x) AS
  TRY_CAST(regexp_extract(
    regexp_replace(translate(x, '($,)', '-'), '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g'),
    '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(28, 6));

CREATE MACRO day_of(x) AS
  CASE WHEN regexp_full_match(stripped(x),
      '(\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?)( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
      AND x NOT LIKE '%0000%'
    THEN try_strptime(split_part(stripped(x), ' ', 1), ['%m/%d/%Y', '%Y-%m-%d'])::DATE END;

CREATE MACRO monday_of(x) AS
  x - (isodow(x) - 1)::INT;

CREATE MACRO code_of(x) AS
  TRY_CAST(regexp_extract(stripped(x), '^[0-9]{5}') AS INT);

CREATE MACRO stamp_of(x) AS
  CASE WHEN regexp_full_match(x, 'AP_Analysis_Report_\d{8}_([01]\d|2[0-3])[0-5]\d[0-5]\d\.csv')
      AND substr(x, 20, 4) != '0000'
    THEN try_strptime(substr(x, 20, 15), '%Y%m%d_%H%M%S') END;

CREATE MACRO period_of(x) AS
  CASE WHEN x < 1 THEN NULL WHEN x <= 4 THEN 1 WHEN x <= 9 THEN 2 WHEN x <= 13 THEN 3
    WHEN x <= 17 THEN 4 WHEN x <= 22 THEN 5 WHEN x <= 26 THEN 6 WHEN x <= 30 THEN 7
    WHEN x <= 35 THEN 8 WHEN x <= 39 THEN 9 WHEN x <= 43 THEN 10 WHEN x <= 48 THEN 11
    WHEN x <= 53 THEN 12 END;

CREATE MACRO label_of(x) AS
  'Period ' || period_of(x) || '- Week ' || x;

CREATE MACRO typed_rows(x) AS TABLE
  SELECT *, monday_of(txn_day) AS week_start,
    coalesce(amount_value != 0 AND merch_type = 'Merch' AND folded(category) = 'home services',
      false) AS is_kept,
    is_kept AND txn_day IS NOT NULL AND vendor IS NOT NULL AS is_reportable,
    if(class_name = 'accrued', coalesce(amount_value, 0), 0) AS accrued_purchases,
    if(class_name = 'adjustments', coalesce(amount_value, 0), 0) AS adjustments,
    if(class_name = 'bill', coalesce(amount_value, 0), 0) AS bill,
    if(class_name = 'payment', coalesce(amount_value, 0), 0) AS payment,
    accrued_purchases + adjustments + bill + payment AS net
  FROM (
    SELECT *,
      (account_code IN (13150, 21110, 21117) AND canonical_type IN
        ('bill payment', 'vendor prepayment', 'vendor prepayment application')) IS TRUE
        AS fits_payment,
      (account_code IN (21109, 21142) AND canonical_type IN
        ('vendor bill', 'bill credit', 'item receipt')) IS TRUE AS fits_accrued,
      (account_code IN (21110, 21117, 21142) AND canonical_type IN
        ('vendor bill', 'bill credit', 'vendor credit', 'journal')) IS TRUE AS fits_bill,
      (canonical_type = 'journal' AND NOT fits_bill) IS TRUE AS fits_adjustments,
      CASE WHEN fits_payment THEN 'payment' WHEN fits_accrued THEN 'accrued'
        WHEN fits_bill THEN 'bill' WHEN fits_adjustments THEN 'adjustments' ELSE 'other'
      END AS class_name
    FROM (
      SELECT *, present(vendor_name) AS vendor, value_of(amount) AS amount_value,
        day_of(txn_date) AS txn_day, code_of(gl_account) AS account_code,
        CASE spelling WHEN 'bill' THEN 'vendor bill' WHEN 'vendorbill' THEN 'vendor bill'
          WHEN 'journal entry' THEN 'journal' WHEN 'itemreceipt' THEN 'item receipt'
          WHEN 'billpayment' THEN 'bill payment' WHEN 'vendorprepayment' THEN 'vendor prepayment'
          WHEN 'vendorprepayment application' THEN 'vendor prepayment application'
          ELSE spelling END AS canonical_type
      FROM (SELECT *, normalized(txn_type) AS spelling FROM query_table(x))));
