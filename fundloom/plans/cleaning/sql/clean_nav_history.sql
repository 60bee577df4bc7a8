-- One NAV per fund and calendar day.
SELECT amfi_code, date, nav, source_label FROM daily_nav
