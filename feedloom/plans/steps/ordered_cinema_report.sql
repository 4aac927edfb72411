SELECT row_number() OVER (ORDER BY provincia) AS line_no, * FROM ({{cinema_summary}})
