SELECT min(id) AS id, categoria, cod_localidad, arg_min(nombre, id) AS nombre, arg_min(provincia, id) AS provincia,
       arg_min(domicilio, id) AS domicilio, arg_min(cp, id) AS cp, arg_min(telefono, id) AS telefono,
       arg_min(mail, id) AS mail, arg_min(web, id) AS web, count(*) AS n_merged
FROM (SELECT *, {{folded_name}} AS name, CASE WHEN cod_localidad IS NULL OR name = '' THEN id END AS alone
      FROM stored_venues)
GROUP BY categoria, cod_localidad, name, alone
