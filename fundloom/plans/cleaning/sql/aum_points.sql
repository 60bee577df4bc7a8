-- The last numeric AUM of each fund and date.
SELECT amfi_code, as_of_date, aum FROM performance_rows
WHERE amfi_code IS NOT NULL AND as_of_date IS NOT NULL AND aum IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY amfi_code, as_of_date ORDER BY line_no DESC) = 1
