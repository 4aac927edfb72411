WITH {{feed_rows}}
SELECT source, row_no, cod_area, telefono, cod_area || '-' || telefono AS phone FROM common_rows
