WITH usable AS (
    SELECT categoria, provincia,
           coalesce(len(regexp_extract_all(telefono, '[0-9]')) >= 8, false) AS phone,
           coalesce(regexp_full_match(mail, ' *[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ *'), false) AS letter,
           coalesce(regexp_full_match(web, '(?s) *([hH][tT][tT][pP][sS]?://)?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+(/.*)? *'), false)
               AS site
    FROM stored_venues
)
SELECT categoria, provincia, count(*) AS n_venues, count(*) FILTER (phone) AS n_phone, count(*) FILTER (letter) AS n_mail,
       count(*) FILTER (site) AS n_web, count(*) FILTER (NOT phone AND NOT letter AND NOT site) AS n_unreachable
FROM usable GROUP BY categoria, provincia
