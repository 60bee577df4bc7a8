-- The daily NAV with its change from the day before.
SELECT *, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS move FROM daily_nav
