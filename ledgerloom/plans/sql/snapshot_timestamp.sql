SELECT file_path, snapshot_ts FROM dropped_files
