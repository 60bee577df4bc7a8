-- Every day between the earliest and the latest fact.
SELECT strftime(date, '%Y%m%d')::INT AS date_id, date, year(date)::INT AS year, 'Q' || quarter(date) AS quarter,
    month(date)::INT AS month, monthname(date) AS month_name, day(date)::INT AS day,
    (isodow(date) - 1)::INT AS weekday, dayname(date) AS weekday_name, week(date)::INT AS week_of_year
FROM (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (
        SELECT date FROM observations
        UNION ALL SELECT transaction_date FROM clean_transactions
        UNION ALL SELECT as_of_date FROM performance_rows
    )
)
