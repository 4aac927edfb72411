SELECT id, cod_localidad, id_departamento, id_provincia,
       CASE WHEN floor(cod_localidad / 1000) = id_departamento THEN 'id_provincia'
            WHEN floor(cod_localidad / 1000000) = id_provincia THEN 'id_departamento'
            WHEN floor(id_departamento / 1000) = id_provincia THEN 'cod_localidad' END AS suspect
FROM stored_venues
WHERE floor(cod_localidad / 1000) <> id_departamento OR floor(cod_localidad / 1000000) <> id_provincia
   OR floor(id_departamento / 1000) <> id_provincia
