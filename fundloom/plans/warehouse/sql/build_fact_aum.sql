-- The AUM points, numbered by code and date.
SELECT row_number() OVER (ORDER BY amfi_code, as_of_date) AS aum_id, amfi_code,
    strftime(as_of_date, '%Y%m%d')::INT AS date_id, aum AS aum_value
FROM aum_points
