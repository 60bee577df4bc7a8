-- A real day of the years 1678 to 2261, or null.
CASE WHEN regexp_matches(trimmed($text),
    '^(\d\d?-(\d\d?|[A-Za-z]{3})-\d{4}|\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?)([ T]|$)')
    AND regexp_extract($text, '\d{4}') BETWEEN '1678' AND '2261'
    THEN try_strptime(regexp_extract($text, '\d+[-/]\w+[-/]\d+'),
        ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d', '%d-%b-%Y'])::DATE END
