SELECT provincia, cant_espacios_incaa FROM ({{cinema_summary}})
