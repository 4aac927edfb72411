SELECT * FROM ({{capacity_per_province}})
FULL JOIN (SELECT provincia, count(*) AS cant_registros FROM stored_venues WHERE provincia IS NOT NULL GROUP BY provincia)
USING (provincia)
