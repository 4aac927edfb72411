SELECT * FROM stored_venues
UNION ALL
SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM stored_venues) AS id) FROM ({{unified_venues}})
