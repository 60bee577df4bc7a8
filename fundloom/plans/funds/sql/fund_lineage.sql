-- The transitive closure of shared names.
WITH RECURSIVE named AS (
    SELECT amfi_code, nullif(lower(trimmed(scheme_name)), '') AS name FROM master_rows WHERE amfi_code IS NOT NULL
), reach(amfi_code, relative) AS (
    SELECT amfi_code, amfi_code FROM named
    UNION
    SELECT reach.amfi_code, b.amfi_code FROM reach JOIN named a ON a.amfi_code = reach.relative
        JOIN named b ON a.name = b.name
)
SELECT r.amfi_code, min(relative) AS family_code, count(*) AS family_size, arg_max(relative, line_no) AS current_code
FROM reach r JOIN listed_funds f ON f.amfi_code = r.relative GROUP BY r.amfi_code
