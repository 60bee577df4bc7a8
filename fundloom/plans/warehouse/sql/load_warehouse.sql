-- The size of each table after a load.
SELECT 'dim_fund' AS table_name, count(*) AS n_rows FROM listed_funds
UNION ALL SELECT 'dim_date', count(*) FROM build_dim_date
UNION ALL SELECT 'fact_nav', count(*) FROM daily_nav
UNION ALL SELECT 'fact_transactions', count(*) FROM clean_transactions
UNION ALL SELECT 'fact_performance', count(*) FROM scheme_performance
UNION ALL SELECT 'fact_aum', count(*) FROM aum_points
