-- The five highest peaks of AUM.
SELECT amfi_code, aum AS latest_aum FROM aum_points
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY aum DESC) = 1
ORDER BY aum DESC, amfi_code LIMIT 5
