-- The five highest last AUM points.
SELECT amfi_code, as_of_date, aum AS latest_aum FROM aum_points
QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY amfi_code)
ORDER BY aum DESC, amfi_code LIMIT 5
