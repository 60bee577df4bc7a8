-- Gaps counted on the filled series, and flat runs as islands of equal prices.
WITH spells AS (
    SELECT amfi_code, observed_on, count(*) - 1 AS filled FROM daily_nav GROUP BY ALL
), islands AS (
    SELECT amfi_code, nav, row_number() OVER (PARTITION BY amfi_code ORDER BY date)
        - row_number() OVER (PARTITION BY amfi_code, nav ORDER BY date) AS island
    FROM observations
), flat AS (
    SELECT amfi_code, max(n) AS longest_flat_run
    FROM (SELECT amfi_code, count(*) AS n FROM islands GROUP BY amfi_code, nav, island) GROUP BY amfi_code
)
SELECT amfi_code, min(observed_on) AS first_date, max(observed_on) AS last_date, count(*) AS observed_days,
    sum(filled)::BIGINT AS filled_days, max(filled)::INT AS longest_gap_days,
    first(observed_on + 1 ORDER BY filled DESC, observed_on) FILTER (filled > 0) AS gap_start, longest_flat_run
FROM spells JOIN flat USING (amfi_code) GROUP BY amfi_code, longest_flat_run
