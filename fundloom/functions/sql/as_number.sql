-- A finite number, or null.
CASE WHEN regexp_full_match(trimmed($text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast(trimmed($text) AS DOUBLE)) THEN try_cast(trimmed($text) AS DOUBLE) END
