-- The daily NAV once all rows have arrived.
SELECT amfi_code, date, nav, observed_on FROM daily_nav
