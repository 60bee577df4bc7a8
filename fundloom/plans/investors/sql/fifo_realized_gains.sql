-- Each sale's stretch of units, joined to every purchase that it overlaps.
WITH totals AS (
    SELECT *, sum(if(direction > 0, size, 0)) OVER dealing AS bought, sum(if(direction < 0, size, 0))
        OVER dealing AS sold,
        row_number() OVER dealing AS step
    FROM (SELECT *, units::DECIMAL(28, 6) AS size FROM trades)
    WINDOW dealing AS (PARTITION BY investor_id, amfi_code ORDER BY transaction_date, direction DESC, line_no)
), sales AS (
    SELECT *, coalesce(lag(used) OVER (PARTITION BY investor_id, amfi_code ORDER BY step), 0) AS used_before
    FROM (
        SELECT *, sold + least(0, min(bought - sold) OVER (PARTITION BY investor_id, amfi_code ORDER BY step)) AS used
        FROM totals WHERE direction < 0
    )
), costs AS (
    SELECT s.line_no, sum((least(p.bought, s.used) - greatest(p.bought - p.size, s.used_before))::DOUBLE
        * p.amount / p.size) AS paid
    FROM sales s JOIN totals p USING (investor_id, amfi_code)
    WHERE p.direction > 0 AND p.size > 0 AND p.bought > s.used_before AND p.bought - p.size < s.used
    GROUP BY s.line_no
)
SELECT line_no, investor_id, amfi_code, transaction_date, (used - used_before)::DOUBLE AS matched_units,
    (size - used + used_before)::DOUBLE AS unmatched_units, coalesce(paid, 0) AS cost,
    if(matched_units > 0, amount * matched_units / size::DOUBLE, 0) AS proceeds,
    round((proceeds - cost)::DECIMAL(38, 9), 4)::DOUBLE AS gain
FROM sales LEFT JOIN costs USING (line_no)
