trim(regexp_replace(lower(strip_accents(nombre)), '[^a-z0-9]+', ' ', 'g'))
