SELECT file_path, folder, file_name, snapshot_ts, size_bytes,
  (SELECT nullif(count(*), 0)::INT FROM dropped_files newer
   WHERE newer.folder = f.folder AND newer.snapshot_ts >= f.snapshot_ts) AS recency
FROM dropped_files f WHERE is_extract
