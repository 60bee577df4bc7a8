-- Each fund's newest observation.
SELECT amfi_code, max(date) AS date, arg_max(nav, date) AS nav FROM observations GROUP BY amfi_code
