SELECT folder,
  CASE WHEN extract_count = 0 THEN 'no_extract' WHEN file_path IS NULL THEN 'bad_stamp'
    WHEN size_bytes = 0 THEN 'zero_bytes' ELSE 'ok' END AS status,
  file_name, snapshot_ts, snapshot_ts < TIMESTAMP '2025-08-25' AS is_stale, extract_count
FROM (SELECT folder, count(*) FILTER (is_extract) AS extract_count FROM dropped_files GROUP BY ALL)
LEFT JOIN newest_files USING (folder) LEFT JOIN dropped_files USING (folder, file_path)
