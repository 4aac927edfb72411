count(*) FILTER (espacio_incaa = 'Si') AS n_si, count(*) FILTER (espacio_incaa = 'SI') AS n_si_upper,
count(*) FILTER (espacio_incaa = 'si') AS n_si_lower, count(*) FILTER (espacio_incaa = 'No') AS n_no,
count(*) FILTER (espacio_incaa = 'NO') AS n_no_upper
