WITH {{feed_rows}}
SELECT source, row_no, violation[1] AS column_name, violation[2] AS rule, violation[3] AS bad_value
FROM (SELECT source, row_no, unnest(violations) AS violation FROM judged_rows)
