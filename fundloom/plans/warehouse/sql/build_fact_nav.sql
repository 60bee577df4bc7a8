-- The daily NAV, numbered by code and date.
SELECT row_number() OVER (ORDER BY amfi_code, date) AS nav_id, amfi_code, strftime(date, '%Y%m%d')::INT AS date_id,
    nav, source_label AS source
FROM daily_nav
