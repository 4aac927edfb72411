-- Defines source_headers: each source's headers with their common names.
source_headers AS (
    SELECT source, split_part(entry, ':', 1) AS header, split_part(entry, ':', -1) AS common,
           entry NOT IN ('fuente', 'sector', 'observaciones') AS required
    FROM (SELECT source, unnest(string_split('categoria provincia localidad nombre fuente ' || entries, ' ')) AS entry
          FROM (VALUES ('museos', 'Cod_Loc:cod_localidad IdProvincia:id_provincia IdDepartamento:id_departamento '
                                  || 'direccion:domicilio CP:cp cod_area telefono Mail:mail Web:web observaciones'),
                       ('cines', 'cod_localidad id_provincia id_departamento direccion:domicilio cp web '
                                 || 'pantallas butacas espacio_incaa sector'),
                       ('bibliotecas', 'cod_localidad id_provincia id_departamento domicilio cp cod_tel:cod_area '
                                       || 'telefono mail web observaciones')) AS layouts (source, entries))
)
