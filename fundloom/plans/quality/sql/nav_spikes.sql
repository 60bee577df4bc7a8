-- The prices far from their moving median.
SELECT amfi_code, date, nav, median(nav) OVER near AS local_median
FROM observations
WINDOW near AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER near >= 3 AND (nav > 2 * local_median OR nav < local_median / 2)
