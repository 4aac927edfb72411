SELECT file_path,
       make_timestamp(floor(mtime)::BIGINT * 1000000 + round_even((mtime - floor(mtime)) * 1e6, 0)::BIGINT) AS modified_at
FROM landed_files
