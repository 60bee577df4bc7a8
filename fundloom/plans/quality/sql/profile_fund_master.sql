-- The master's values, code shapes and coverage.
SELECT * FROM distinct_attribute_values WHERE metric <> 'fund_house' OR n <= 20
UNION ALL SELECT 'code_length', length(amfi_code)::VARCHAR, count(*) FROM master_rows WHERE amfi_code IS NOT NULL
    GROUP BY ALL
UNION ALL SELECT 'code_prefix', amfi_code[:2], count(*) FROM master_rows WHERE amfi_code IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'distinct_codes', '', count(*) FROM listed_funds
UNION ALL SELECT 'codes_missing_nav', '', count(*) FROM codes_missing_nav
UNION ALL SELECT 'missing_code', amfi_code, row_number() OVER (ORDER BY amfi_code) AS n FROM codes_missing_nav
    QUALIFY n <= 20
