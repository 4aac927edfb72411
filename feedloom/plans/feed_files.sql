-- Defines feed_files and dated_files from landed_files.
placed_files AS (
    SELECT *, split_part(file_path, '/', 1) AS portal, split_part(file_path, '/', 2) AS source,
           split_part(file_path, '/', -1) AS file_name, octet_length(body) AS n_bytes,
           make_timestamp(floor(mtime)::BIGINT * 1000000 + round_even((mtime - floor(mtime)) * 1e6, 0)::BIGINT) AS modified_at,
           regexp_extract(file_name, '^([a-z]+)-([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\.csv$', ['s', 'd', 'm', 'y']) AS part
    FROM landed_files
    WHERE regexp_matches(file_path, '^[^/]*/(museos|cines|bibliotecas)/')
),
feed_files AS (
    SELECT *, CASE WHEN part.s = source AND part.y <> '0000'
                   THEN TRY_CAST(part.y || '-' || part.m || '-' || part.d AS DATE) END AS snapshot_date
    FROM placed_files
),
dated_files AS (SELECT * FROM feed_files WHERE snapshot_date IS NOT NULL)
