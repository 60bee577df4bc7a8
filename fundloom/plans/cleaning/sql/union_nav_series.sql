-- The observations of both origins.
SELECT 'history' AS origin, amfi_code, date, nav FROM observations
UNION ALL SELECT 'feed', amfi_code, date, nav FROM feed_observations
