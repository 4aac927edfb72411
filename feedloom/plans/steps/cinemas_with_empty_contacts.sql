SELECT *, NULL::VARCHAR AS telefono, NULL::VARCHAR AS mail FROM feed_cines
