SELECT * EXCLUDE (cod_area) REPLACE (
    CASE WHEN cod_area NOT IN {{missing_tokens}} AND telefono NOT IN {{missing_tokens}}
         THEN cod_area || '-' || telefono END AS telefono)
FROM feed_museos
