WITH entries AS (
    SELECT *, min(ordinal) FILTER (url IS NOT NULL) OVER (PARTITION BY portal, source, url) AS first_of_url,
           arg_min(url, ordinal) OVER (PARTITION BY portal, source) AS first_url
    FROM feed_manifest
)
SELECT * FROM (
    SELECT ordinal, portal, source, url, unnest([
        CASE WHEN source NOT IN ('museos', 'cines', 'bibliotecas') THEN 'unknown_source' END,
        CASE WHEN portal IN ('', '.', '..') OR source IN ('', '.', '..') OR portal || source LIKE '%/%' THEN 'unfit_name' END,
        CASE WHEN NOT regexp_matches(coalesce(lower(url), ''), '^https?://[^/]') THEN 'no_address' END,
        CASE WHEN ordinal > first_of_url THEN 'repeated' END,
        CASE WHEN url <> first_url THEN 'second_url' END]) AS problem
    FROM entries)
WHERE problem IS NOT NULL
