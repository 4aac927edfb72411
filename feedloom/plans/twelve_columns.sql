cod_localidad, id_provincia, id_departamento, categoria, provincia, localidad, nombre, domicilio, cp, telefono, mail, web
