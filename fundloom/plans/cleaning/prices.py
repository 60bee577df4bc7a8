"""Clean the price history.

A *quote* is a raw row with a code, a date and a positive NAV. An *observation* is the last quote received
for a fund and date. The *daily NAV* forward-fills each observation up to the day before the next one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from fundloom.functions.sql import identifier, literal
from fundloom.functions.text import as_code, as_date, as_number, as_written
from fundloom.operators.partitions import repartition_by_input_size
from fundloom.operators.rows import block_filter_pushdown, deduplicate_keep_last
from fundloom.operators.series import explode_days, with_effective_days
from fundloom.sources.roles import ROLES, conform

FUND_KEY = ["amfi_code"]
FUND_DATE_KEY = ["amfi_code", "date"]

# Bytes of stored prices per forward-fill task. This much input can amount to over half a million rows.
FILL_BYTES_PER_TASK = 2 << 20

# Reasons for rejecting a parsed row; the first matching rule is the one reported.
PRICE_REJECTION_RULES = {
    "no_code": "amfi_code IS NULL",
    "no_date": "date IS NULL",
    "no_number": "nav IS NULL",
    "not_positive": "nav <= 0",
}
IS_VALID_QUOTE = f"NOT ({' OR '.join(PRICE_REJECTION_RULES.values())})"


def parse_prices(raw: DataFrame) -> DataFrame:
    """Parse `amfi_code`, `date` and `nav` in every raw row, using null for unparseable values. Other columns are kept."""
    conformed = conform(raw, ROLES["history"])
    extra_fields = [
        (identifier(name), dtype)
        for name, dtype in conformed.dtypes
        if name not in (*FUND_DATE_KEY, "nav")
    ]
    parsed = conformed.selectExpr(
        *(
            f"{as_written(name)} AS {name}" if dtype == "string" else name
            for name, dtype in extra_fields
        ),
        f"{as_code('amfi_code')} AS amfi_code",
        f"{as_date('date')} AS date",
        f"{as_number('nav')} AS nav",
    )
    return block_filter_pushdown(parsed, "amfi_code", "date", "nav")


def quotes(raw: DataFrame) -> DataFrame:
    """Return the valid rows of a raw price history, including duplicates and corrections."""
    return parse_prices(raw).where(IS_VALID_QUOTE)


def observations(quotes: DataFrame) -> DataFrame:
    """Keep the last quote per fund and date. Invalid rows are already filtered out, so they never replace a valid one."""
    return deduplicate_keep_last(quotes, FUND_DATE_KEY, ["line_no"])


def get_latest_prices(quotes: DataFrame) -> DataFrame:
    """Return each fund's latest observation without shuffling the earlier ones."""
    return deduplicate_keep_last(
        quotes.select(*FUND_DATE_KEY, "nav", "line_no"), FUND_KEY, ["date", "line_no"]
    ).drop("line_no")


def union_observations(observations_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Union observations from separate sources, labelled with their `origin`. No rows are merged or dropped."""
    labelled = (
        df.selectExpr(f"{literal(origin)} AS origin", *FUND_DATE_KEY, "nav")
        for origin, df in observations_by_origin.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def daily_nav(observations: DataFrame) -> DataFrame:
    """Forward-fill to one NAV per fund and calendar day of its history. Other columns are null on filled days."""
    return filled(
        _with_effective_days(
            repartition_by_input_size(observations, FUND_KEY, FILL_BYTES_PER_TASK)
        )
    )


def sort_prices(observations: DataFrame) -> DataFrame:
    """Sort observations by code and date and prepare them for `filled`. The sort and the fill share one shuffle."""
    return _with_effective_days(
        observations.repartitionByRange(*FUND_KEY)
    ).sortWithinPartitions(*FUND_DATE_KEY)


def filled(prices: DataFrame) -> DataFrame:
    """Forward-fill the output of `sort_prices` to a daily NAV, preserving row order and without a shuffle."""
    return explode_days(prices, FUND_KEY, ["nav"])


def _with_effective_days(observations: DataFrame) -> DataFrame:
    extra_cols = [
        identifier(name)
        for name in observations.columns
        if name not in (*FUND_DATE_KEY, "nav", "line_no")
    ]
    return with_effective_days(
        observations.select(*FUND_DATE_KEY, "nav", *extra_cols), FUND_KEY
    )
