-- A fund code, or null.
CASE WHEN as_written($text) IS NOT NULL THEN nullif(trimmed($text), '') END
