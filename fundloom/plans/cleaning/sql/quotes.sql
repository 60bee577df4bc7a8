-- The usable price rows.
SELECT * FROM price_rows WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0
