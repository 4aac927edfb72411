WITH cells AS (
    SELECT 'museos' AS source, * FROM feed_museos UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'cines', * FROM feed_cines UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'bibliotecas', * FROM feed_bibliotecas UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
),
counted AS (
    SELECT *, CASE WHEN text NOT IN {{missing_tokens}} THEN text END AS value,
           nullif(count(value) OVER (PARTITION BY source, column_name, text), 0) AS copies
    FROM cells
)
SELECT source, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null, count(text) - count(value) AS n_token,
       count(DISTINCT value) AS n_distinct, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC NULLS LAST, value) AS top_value, max(copies) AS top_count
FROM counted GROUP BY source, column_name
