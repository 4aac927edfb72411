WITH {{current_answers}}
SELECT ordinal, portal, source, file_path, octet_length(body) AS n_bytes FROM ({{landed_entries}})
