-- The last master row of each code.
SELECT * FROM master_rows WHERE amfi_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY line_no DESC) = 1
