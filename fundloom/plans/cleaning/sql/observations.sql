-- The last quote of each fund and day.
SELECT * FROM quotes
QUALIFY row_number() OVER (PARTITION BY amfi_code, date ORDER BY line_no DESC) = 1
