-- From cells (file_path, record_no, common, text), gives one common row per record.
PIVOT (SELECT file_path, record_no, common, CASE WHEN text NOT IN {{missing_tokens}} THEN text END AS text FROM cells)
ON common IN ('cod_localidad', 'id_provincia', 'id_departamento', 'categoria', 'provincia', 'localidad', 'nombre',
              'domicilio', 'cp', 'cod_area', 'telefono', 'mail', 'web', 'pantallas', 'butacas', 'espacio_incaa',
              'fuente', 'sector', 'observaciones')
USING max(text) GROUP BY file_path, record_no
