SELECT ordinal, format('{0}/{1}/Mayo-2024/{1}-01-05-2024.csv', portal, source) AS month_name_path,
       format('{0}/{1}/2024-5/{1}-1-5-2024.csv', portal, source) AS numeric_path
FROM feed_manifest
WHERE portal NOT IN ('', '.', '..') AND source NOT IN ('', '.', '..') AND portal || source NOT LIKE '%/%'
