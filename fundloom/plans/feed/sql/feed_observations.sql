-- The winning feed price of each fund and day.
SELECT as_code(scheme_code) AS amfi_code, date, nav, fetch_id FROM feed_elements
WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0
QUALIFY row_number() OVER (PARTITION BY amfi_code, date ORDER BY fetched_at DESC, fetch_id DESC, element_no DESC) = 1
