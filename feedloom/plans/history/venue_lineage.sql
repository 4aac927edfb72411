WITH RECURSIVE {{venue_listings}},
identities AS (
    SELECT source, cod_localidad, nombre, domicilio, min(row_id) AS node, list(place) AS places,
           min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
    FROM venue_snapshots JOIN calendar USING (source, snapshot_date)
    WHERE cod_localidad IS NOT NULL AND nombre IS NOT NULL AND domicilio IS NOT NULL
    GROUP BY source, cod_localidad, nombre, domicilio
),
moves AS (
    SELECT source, cod_localidad, place, node, place IN places AS enters, unnest(['n' || nombre, 'd' || domicilio]) AS kept
    FROM identities JOIN calendar USING (source) WHERE place > 1 AND (place IN places) <> (place - 1 IN places)
),
links AS (
    SELECT unnest([min(node), max(node)]) AS a, unnest([max(node), min(node)]) AS b
    FROM moves GROUP BY source, cod_localidad, place, kept HAVING count(*) = 2 AND count(DISTINCT enters) = 2
),
reached (node, other) AS (
    SELECT node, node FROM identities UNION SELECT node, b FROM reached JOIN links ON other = a
)
SELECT source, cod_localidad, nombre, domicilio, min(other) AS lineage_id, count(*) AS n_identities, first_seen, last_seen
FROM identities JOIN reached USING (node) GROUP BY ALL
