-- The listed funds that no price row mentions.
SELECT amfi_code, scheme_name AS fund_name FROM listed_funds ANTI JOIN price_rows USING (amfi_code) ORDER BY amfi_code
