WITH cells AS (
    SELECT id, column_name, found_value,
           array_to_string(list_transform(string_split(found_value, ''), lambda c: printf('%02x', unicode(c))), '') AS digits
    FROM (UNPIVOT stored_venues ON categoria, provincia, localidad, nombre, domicilio, cp, telefono, mail, web
          INTO NAME column_name VALUE found_value)
    WHERE regexp_full_match(found_value, '[\x{00}-\x{FF}]+')
)
SELECT id, column_name, found_value, TRY(decode(unhex(digits))) AS repaired_value
FROM cells WHERE repaired_value <> found_value
