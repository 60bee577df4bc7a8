-- The observations.
SELECT amfi_code, date, line_no, source_label, nav FROM observations
