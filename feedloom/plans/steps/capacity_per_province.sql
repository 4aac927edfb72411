SELECT provincia, cant_pantallas, cant_butacas FROM ({{cinema_summary}})
