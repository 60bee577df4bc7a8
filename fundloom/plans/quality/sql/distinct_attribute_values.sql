-- The master's attribute values in order of first appearance.
SELECT metric, item, row_number() OVER (PARTITION BY metric ORDER BY min(line_no)) AS n
FROM (
    SELECT line_no, unnest(['fund_house', 'category', 'subcategory', 'risk_grade']) AS metric,
        unnest([fund_house, category, subcategory, risk_grade]) AS item
    FROM master_rows
)
WHERE item IS NOT NULL GROUP BY metric, item
