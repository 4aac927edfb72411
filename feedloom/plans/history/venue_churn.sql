WITH {{venue_listings}},
venues AS (SELECT source, list(place) AS places, min(place) AS earliest, max(place) AS latest
           FROM listings GROUP BY source, cod_localidad, nombre)
SELECT source, snapshot_date,
       count(*) FILTER (place IN places) AS n_listed,
       count(*) FILTER (place = earliest) AS n_new,
       count(*) FILTER (place IN places AND place - 1 NOT IN places AND place > earliest) AS n_returned,
       count(*) FILTER (place - 1 IN places AND place NOT IN places AND place < latest) AS n_paused,
       count(*) FILTER (place - 1 = latest) AS n_closed
FROM calendar LEFT JOIN venues USING (source) GROUP BY source, snapshot_date
