WITH RECURSIVE keys AS (
    SELECT id, regexp_replace(telefono, '[^0-9]', '', 'g') AS contact FROM stored_venues WHERE length(contact) >= 8
    UNION ALL
    SELECT id, translate(trim(mail, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM stored_venues WHERE mail LIKE '%@%'
),
links AS (
    SELECT unnest([id, first_holder]) AS a, unnest([first_holder, id]) AS b
    FROM (SELECT id, min(id) OVER (PARTITION BY contact) AS first_holder FROM keys)
),
reached (origin, id) AS (
    SELECT id, id FROM stored_venues UNION SELECT origin, b FROM reached JOIN links ON id = a AND b > origin
),
members AS (SELECT id, min(origin) AS network_id FROM reached GROUP BY id)
SELECT id, network_id, count(*) OVER network AS network_size, count(DISTINCT cod_localidad) OVER network AS n_towns
FROM members JOIN stored_venues USING (id) WINDOW network AS (PARTITION BY network_id)
