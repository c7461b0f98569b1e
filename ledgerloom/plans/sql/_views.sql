-- The views of the tables that several statements share. Each may use those above it.

CREATE VIEW typed AS
  SELECT *, present(doc_number) AS doc, present(ref_doc) AS ref, present(po_number) AS po,
    day_of(due_date) AS due_day
  FROM typed_rows(ap_ledger);

CREATE VIEW reportable AS
  SELECT * FROM typed WHERE is_reportable;

CREATE VIEW postings AS
  SELECT DISTINCT ON (line_id) * FROM typed
  WHERE txn_day IS NOT NULL AND vendor IS NOT NULL AND amount_value != 0;

CREATE VIEW bills AS
  SELECT doc, min(vendor) AS vendor, min(txn_day) AS bill_day, min(due_day) AS due_day,
    sum(amount_value) AS amount
  FROM postings WHERE class_name = 'bill' AND canonical_type = 'vendor bill' AND doc IS NOT NULL
  GROUP BY doc;

CREATE VIEW calendar AS
  SELECT fiscal_year, n::INT AS fiscal_week, period_of(n) AS fiscal_period,
    label_of(n) AS week_label, start_date + (7 * (n - 1))::INT AS week_start
  FROM fiscal_years, range(1, 54) weeks(n) WHERE n <= 52 OR is_53_week;

CREATE VIEW snapshots AS
  SELECT *, stamp_of(file_name) AS snapshot_ts FROM typed_rows(ledger_snapshots)
  WHERE snapshot_ts IS NOT NULL;

CREATE VIEW stamps AS
  SELECT snapshot_ts, row_number() OVER by_time AS n, lag(snapshot_ts) OVER by_time AS previous_ts,
    lead(snapshot_ts) OVER by_time AS next_ts
  FROM (SELECT DISTINCT snapshot_ts FROM snapshots) WINDOW by_time AS (ORDER BY snapshot_ts);

CREATE VIEW snapshot_lines AS
  SELECT DISTINCT snapshot_ts, line_id, amount_value, present(txn_date) AS txn_date,
    present(amount) AS amount, present(gl_account) AS gl_account, present(txn_type) AS txn_type,
    present(vendor_name) AS vendor_name, present(merch_type) AS merch_type,
    present(category) AS category
  FROM snapshots;

CREATE VIEW listing_headers AS
  SELECT listing_id, col_index, header, if(is_53_week, 53, 52) AS year_length,
    regexp_extract(regexp_replace(header, '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g'),
      '(?i)period *(\d+) *- *week *(\d+)', ['period', 'week']) AS found,
    TRY_CAST(found['week'] AS INT) AS fiscal_week,
    TRY_CAST(found['period'] AS INT) AS claimed_period
  FROM (SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1)::INT AS col_index
        FROM week_listings);

CREATE VIEW listing_progress AS
  SELECT *, CASE WHEN latest_week < if(is_53_week, 53, 52) THEN latest_week + 1 END AS next_week
  FROM week_listings
  LEFT JOIN (SELECT listing_id, max(fiscal_week) AS latest_week FROM listing_headers GROUP BY ALL)
    USING (listing_id);

CREATE VIEW listing_cells AS
  SELECT *, value_of(cell) AS figure
  FROM (SELECT row_id, col_index, listing_id, vendor_name, fiscal_week, year_length,
          cells[col_index] AS cell
        FROM listing_rows JOIN listing_headers USING (listing_id))
  WHERE fiscal_week IS NOT NULL AND cell IS NOT NULL;

CREATE VIEW dropped_files AS
  SELECT *, stamp_of(file_name) AS snapshot_ts, octet_length(file_bytes) AS size_bytes,
    regexp_full_match(file_name, 'AP_Analysis_Report_\d{8}_\d{6}\.csv') AS is_extract
  FROM (SELECT *, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
          split_part(file_path, '/', -1) AS file_name
        FROM extract_files);

CREATE VIEW newest_files AS
  SELECT folder, arg_max(file_path, snapshot_ts) AS file_path
  FROM dropped_files WHERE is_extract GROUP BY folder HAVING count(*) = count(snapshot_ts);

CREATE VIEW file_lines AS
  SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY n) AS line_no,
    [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
     FOR f IN regexp_extract_all(line || '^', '("(?:[^"]|"")*"|[^^]*)\^', 1)] AS fields
  FROM (
    SELECT file_path, regexp_replace(unnest(lines), '\r?\n$', '') AS line,
      generate_subscripts(lines, 1) AS n
    FROM (SELECT file_path, regexp_extract_all(
            regexp_replace(decode(file_bytes), '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+\n?') AS lines
          FROM dropped_files WHERE is_extract))
  WHERE line != '';

CREATE VIEW file_states AS
  SELECT *, [h FOR h IN ['Account', 'Amount', 'Category', 'Date', 'Name', 'Type', 'merchType']
             IF NOT list_contains(header, h)] AS absent_headers,
    CASE WHEN header = [] THEN 'empty' WHEN overlong_records > 0 THEN 'overlong'
      WHEN absent_headers != [] THEN 'incomplete' ELSE 'sound' END AS state
  FROM (
    SELECT f.file_path, folder, file_name, snapshot_ts, coalesce(h.fields, []) AS header,
      count(r.line_no) AS record_count,
      count(*) FILTER (array_to_string(r.fields[len(h.fields) + 1:], '') != '') AS overlong_records
    FROM dropped_files f
    LEFT JOIN file_lines h ON h.file_path = f.file_path AND h.line_no = 1
    LEFT JOIN file_lines r ON r.file_path = f.file_path AND r.line_no > 1
    WHERE is_extract GROUP BY ALL);

CREATE VIEW file_records AS
  SELECT file_path, folder, file_name, snapshot_ts, state,
    texts[list_position(header, 'Date')] AS txn_date,
    texts[list_position(header, 'Amount')] AS amount,
    texts[list_position(header, 'Account')] AS gl_account,
    texts[list_position(header, 'Type')] AS txn_type,
    texts[list_position(header, 'Name')] AS vendor_name,
    texts[list_position(header, 'merchType')] AS merch_type,
    texts[list_position(header, 'Category')] AS category,
    texts[list_position(header, 'Document Number')] AS doc_number,
    texts[list_position(header, 'Memo')] AS memo
  FROM file_states
  JOIN (SELECT file_path, [present(f) FOR f IN fields] AS texts FROM file_lines WHERE line_no > 1)
    USING (file_path);

CREATE VIEW typed_records AS
  SELECT * FROM typed_rows(file_records) WHERE state = 'sound' AND snapshot_ts IS NOT NULL;
