WITH folders AS (
  SELECT folder, max(snapshot_ts) FILTER (state = 'sound') AS usable_ts,
    max(snapshot_ts) FILTER (state != 'sound') AS rejected_ts,
    count(*) FILTER (state != 'sound' OR snapshot_ts IS NULL) AS rejected_files
  FROM file_states GROUP BY folder),
totals AS (
  SELECT f.folder, f.snapshot_ts AS usable_ts, f.file_name, record_count,
    coalesce(sum(accrued_purchases), 0) AS accrued_purchases,
    coalesce(sum(adjustments), 0) AS adjustments,
    coalesce(sum(bill), 0) AS bill, coalesce(sum(payment), 0) AS payment
  FROM file_states f LEFT JOIN typed_records r
    ON r.file_path = f.file_path AND is_reportable AND week_start = DATE '2025-08-18'
  GROUP BY ALL)
SELECT folder, file_name, usable_ts IS NULL OR (rejected_ts > usable_ts) IS TRUE AS is_behind,
  rejected_files, record_count, accrued_purchases, adjustments, bill, payment
FROM folders LEFT JOIN totals USING (folder, usable_ts)
