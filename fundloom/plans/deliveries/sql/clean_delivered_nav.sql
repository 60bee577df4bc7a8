-- Each delivery's daily prices.
WITH kept AS (
    SELECT delivery_id, as_code(code_text) AS amfi_code, as_date(date_text) AS date, as_number(nav_text) AS nav
    FROM (
        SELECT *, record[places['amfi_code']] AS code_text, record[places['date']] AS date_text,
            record[places['nav']] AS nav_text
        FROM delivered_records WHERE file_name = 'nav_history.csv'
    )
    WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0
    QUALIFY row_number() OVER (PARTITION BY delivery_id, amfi_code, date ORDER BY file_id DESC, record_no DESC) = 1
), calendar AS (
    SELECT delivery_id, amfi_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM kept GROUP BY delivery_id, amfi_code
)
SELECT c.*, k.nav, c.date > k.date AS filled
FROM calendar c ASOF JOIN kept k ON c.delivery_id = k.delivery_id AND c.amfi_code = k.amfi_code AND c.date >= k.date
