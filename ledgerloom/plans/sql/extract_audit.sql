SELECT file_path, state, len(header)::INT AS column_count, record_count, overlong_records,
  absent_headers,
  CASE WHEN state != 'empty' THEN header != (
    SELECT arg_max(header, snapshot_ts) FROM file_states earlier
    WHERE earlier.folder = f.folder AND earlier.snapshot_ts < f.snapshot_ts
      AND earlier.state != 'empty') END AS layout_changed
FROM file_states f
