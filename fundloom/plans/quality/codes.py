"""Fund master profiling and referential integrity checks of its codes against the other datasets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs, literal
from fundloom.operators.running import add_group_row_numbers
from fundloom.plans.cleaning.master import extract_fund_codes

# The maximum number of fund houses, and of uncovered codes, listed in the master profile.
PROFILE_LIST_LIMIT = 20


def compute_code_coverage(master: DataFrame, raw_history: DataFrame) -> DataFrame:
    """Return the distinct codes in `master`, flagged as `covered` if they appear in any history row, valid or not."""
    history_codes = (
        extract_fund_codes(raw_history)
        .selectExpr("amfi_code", "true AS priced")
        .distinct()
    )
    master_codes = master.where("amfi_code IS NOT NULL").select("amfi_code").distinct()
    return master_codes.join(history_codes, "amfi_code", "left").selectExpr(
        "amfi_code", "priced IS NOT NULL AS covered"
    )


def find_unpriced_funds(funds: DataFrame, raw_history: DataFrame) -> DataFrame:
    """Return the listed funds that have no NAV history rows, ordered by code."""
    unpriced = funds.join(
        extract_fund_codes(raw_history).select("amfi_code").distinct(),
        "amfi_code",
        "left_anti",
    )
    return unpriced.selectExpr("amfi_code", "scheme_name AS fund_name").orderBy(
        "amfi_code"
    )


def find_unlisted_codes(
    datasets: Mapping[str, DataFrame], funds: DataFrame
) -> DataFrame:
    """Return the codes in each raw dataset that are missing from the master, with row count and first line number."""
    code_dfs = (
        extract_fund_codes(raw_df).selectExpr(f"{literal(name)} AS dataset", "*")
        for name, raw_df in datasets.items()
    )
    grouped = reduce(DataFrame.union, code_dfs).groupBy("dataset", "amfi_code")
    counts = grouped.agg(*exprs("count(*) AS n_rows", "min(line_no) AS first_line"))
    return counts.join(funds, "amfi_code", "left_anti").select(*counts.columns)


def build_master_profile(master: DataFrame, raw_history: DataFrame) -> DataFrame:
    """Profile the master's attribute values, code formats and code coverage as (`metric`, `item`, `n`) rows."""
    coverage = compute_code_coverage(master, raw_history)
    totals = coverage.selectExpr(
        "stack(2, 'distinct_codes', '', count(*), 'codes_missing_nav', '', count_if(NOT covered)) AS (metric, item, n)"
    )
    uncovered_sample = (
        coverage.where("NOT covered")
        .orderBy("amfi_code")
        .limit(PROFILE_LIST_LIMIT)
        .selectExpr("posexplode(array_sort(collect_list(amfi_code))) AS (place, item)")
        .selectExpr("'missing_code' AS metric", "item", "bigint(place + 1) AS n")
    )
    attribute_values = get_distinct_attribute_values(master).where(
        f"metric != 'fund_house' OR n <= {PROFILE_LIST_LIMIT}"
    )
    return (
        attribute_values.union(count_code_formats(master))
        .union(totals)
        .union(uncovered_sample)
    )


def get_distinct_attribute_values(master: DataFrame) -> DataFrame:
    """Return the distinct fund houses, categories, subcategories and risk grades, numbered by first appearance."""
    attributes = ["fund_house", "category", "subcategory", "risk_grade"]
    unpivoted = master.unpivot("line_no", attributes, "metric", "item").where(
        "item IS NOT NULL"
    )
    distinct_values = unpivoted.groupBy("metric", "item").agg(
        *exprs("min(line_no) AS first_line")
    )
    return add_group_row_numbers(distinct_values, ["metric"], ["first_line"], "n").drop(
        "first_line"
    )


def count_code_formats(master: DataFrame) -> DataFrame:
    """Count master rows by code length and by two-character code prefix."""
    code_formats = master.where("amfi_code IS NOT NULL").selectExpr(
        "stack(2, 'code_length', string(length(amfi_code)), 'code_prefix', left(amfi_code, 2)) AS (metric, item)"
    )
    return code_formats.groupBy("metric", "item").agg(*exprs("count(*) AS n"))
