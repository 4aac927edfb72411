-- From current_answers, gives the entry and body that a refresh lands for each feed.
SELECT ordinal, portal, source, format('{0}/{1}/Mayo-2024/{1}-01-05-2024.csv', portal, source) AS file_path, body
FROM feed_manifest JOIN current_answers USING (url)
WHERE success AND source IN ('museos', 'cines', 'bibliotecas') AND portal NOT IN ('', '.', '..') AND portal NOT LIKE '%/%'
QUALIFY ordinal = max(ordinal) OVER (PARTITION BY portal, source)
