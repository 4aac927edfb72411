SELECT * RENAME (cod_loc AS cod_localidad, idprovincia AS id_provincia, iddepartamento AS id_departamento,
                 direccion AS domicilio)
FROM feed_museos
