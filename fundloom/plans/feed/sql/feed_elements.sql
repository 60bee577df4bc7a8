-- The elements of usable fetches, with their date and price.
SELECT * EXCLUDE (date_text, nav_text), as_date(date_text) AS date, as_number(nav_text) AS nav
FROM (
    SELECT *, element ->> 'date' AS date_text, element ->> 'nav' AS nav_text
    FROM (
        SELECT fetch_id, scheme_code, fetched_at, generate_subscripts(elements, 1)::INT AS element_no,
            unnest(elements) AS element
        FROM fetches WHERE status = 'ok'
    )
)
