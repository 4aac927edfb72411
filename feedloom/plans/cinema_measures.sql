coalesce(sum(pantallas), 0)::BIGINT AS cant_pantallas,
coalesce(sum(butacas), 0)::BIGINT AS cant_butacas,
CASE WHEN count(espacio_incaa) > 0 THEN count(*) FILTER (espacio_incaa = 'Si') END AS cant_espacios_incaa
