-- The size of each standard report.
SELECT 'top_funds_by_aum' AS report, count(*) AS n_rows FROM top_funds_by_aum
UNION ALL SELECT 'monthly_avg_nav', count(*) FROM monthly_avg_nav
UNION ALL SELECT 'sip_totals_by_year', count(*) FROM sip_totals_by_year
UNION ALL SELECT 'transactions_by_state', count(*) FROM transactions_by_state
UNION ALL SELECT 'funds_in_expense_band', count(*) FROM funds_in_expense_band
UNION ALL SELECT 'top_funds_by_1y_return', count(*) FROM top_funds_by_1y_return
UNION ALL SELECT 'monthly_nav_volatility', count(*) FROM monthly_nav_volatility
UNION ALL SELECT 'monthly_redemptions', count(*) FROM monthly_redemptions
UNION ALL SELECT 'expense_by_fund_house', count(*) FROM expense_by_fund_house
UNION ALL SELECT 'performance_anomalies', count(*) FROM performance_anomalies
