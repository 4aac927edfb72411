WITH {{feed_files}},
files AS (FROM dated_files),
{{file_rows}},
pairs AS (
    SELECT file_path, names, lag(file_path) OVER feed AS previous_path, lag(names) OVER feed AS earlier
    FROM files JOIN headers USING (file_path)
    WINDOW feed AS (PARTITION BY portal, source ORDER BY snapshot_date, mtime, file_path)
)
SELECT file_path, previous_path,
       list_sort(list_distinct(list_filter(names, lambda name: name NOT IN earlier))) AS added,
       list_sort(list_distinct(list_filter(earlier, lambda name: name NOT IN names))) AS removed,
       list_filter(names, lambda name, i: name IN earlier AND list_position(names, name) = i)
           <> list_filter(earlier, lambda name, i: name IN names AND list_position(earlier, name) = i) AS reordered
FROM pairs WHERE names <> earlier
