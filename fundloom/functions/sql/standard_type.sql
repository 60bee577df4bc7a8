-- The standard transaction type, or null if the text is missing.
CASE WHEN as_written($text) IS NOT NULL THEN
    CASE trim(regexp_replace(lower($text), '[^a-z0-9]+', ' ', 'g'), ' ')
        WHEN 'sip' THEN 'SIP' WHEN 's i p' THEN 'SIP'
        WHEN 'systematic investment' THEN 'SIP' WHEN 'systematic investment plan' THEN 'SIP'
        WHEN 'lumpsum' THEN 'LUMPSUM' WHEN 'lump sum' THEN 'LUMPSUM' WHEN 'one time' THEN 'LUMPSUM'
        WHEN 'redemption' THEN 'REDEMPTION' WHEN 'sell' THEN 'REDEMPTION' WHEN 'withdrawal' THEN 'REDEMPTION'
        ELSE 'UNKNOWN' END END
