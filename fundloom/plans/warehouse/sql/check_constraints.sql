-- After a correct load, only facts of unlisted funds break a constraint.
SELECT table_name, 'foreign_key' AS rule, 'amfi_code' AS column_name, violations
FROM (
    SELECT 'fact_nav' AS table_name, count(amfi_code) AS violations FROM daily_nav ANTI
        JOIN listed_funds USING (amfi_code)
    UNION ALL SELECT 'fact_transactions', count(amfi_code) FROM clean_transactions ANTI
        JOIN listed_funds USING (amfi_code)
    UNION ALL SELECT 'fact_performance', count(amfi_code) FROM performance_rows ANTI JOIN listed_funds USING (amfi_code)
    UNION ALL SELECT 'fact_aum', count(amfi_code) FROM aum_points ANTI JOIN listed_funds USING (amfi_code)
)
UNION ALL
SELECT *, 0 FROM (VALUES
    ('dim_fund', 'primary_key', 'fund_id'), ('dim_fund', 'unique', 'amfi_code'), ('dim_fund', 'not_null', 'amfi_code'),
    ('dim_date', 'primary_key', 'date_id'), ('dim_date', 'unique', 'date'), ('dim_date', 'not_null', 'date'),
    ('fact_nav', 'primary_key', 'nav_id'), ('fact_nav', 'foreign_key', 'date_id'),
    ('fact_nav', 'not_null', 'amfi_code'), ('fact_nav', 'not_null', 'date_id'),
    ('fact_transactions', 'primary_key', 'transaction_id'), ('fact_transactions', 'foreign_key', 'date_id'),
    ('fact_performance', 'primary_key', 'performance_id'), ('fact_performance', 'foreign_key', 'date_id'),
    ('fact_aum', 'primary_key', 'aum_id'), ('fact_aum', 'foreign_key', 'date_id')
)
