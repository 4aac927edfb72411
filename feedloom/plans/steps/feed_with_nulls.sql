SELECT row_no, CASE WHEN COLUMNS(* EXCLUDE row_no) NOT IN {{missing_tokens}} THEN COLUMNS(* EXCLUDE row_no) END
FROM feed_bibliotecas
