import random

import pytest

from fundloom.plans.inputs import FundData
from fundloom.plans.investors.queries import investor_monthly_statements
from fundloom.plans.investors.statements import build_monthly_statements
from tests.helpers import (
    assert_rows_equal,
    measure_max_shuffle_rows,
    write_raw_folder,
    stated,
)


def test_inactive_holding_months_are_not_shuffled(spark, tmp_path):
    trades = [
        (code, f"I{n}", "05-01-2015", "sip", "10", "2")
        for code in "ABC"
        for n in range(10)
    ]
    trades.append(("A", "I0", "05-12-2024", "redemption", "8", "1"))
    prices = [
        (code, f"01-03-{year}", str(year - 2000))
        for code in "AB"
        for year in (2015, 2020)
    ]
    raw_dir = write_raw_folder(
        tmp_path, investor_transactions=trades, nav_history=prices
    )
    statements_df = investor_monthly_statements(spark, raw_dir)
    assert_rows_equal(statements_df, stated(raw_dir, "investor_monthly_statements"))
    assert measure_max_shuffle_rows(statements_df) <= 2 * len(trades)


@pytest.mark.parametrize("max_group_rows", [1000, 20])
def test_statements_are_independent_of_large_group_threshold(
    spark, tmp_path, max_group_rows
):
    rng = random.Random(0)

    def random_date(first_year, last_year):
        return f"{rng.randint(1, 28):02}-{rng.randint(1, 12):02}-{rng.randint(first_year, last_year)}"

    trades = [
        (
            rng.choice("ABCD"),
            investor,
            random_date(2022, 2023),
            rng.choice(["sip", "sip", "redemption"]),
            "30",
            "1.5",
        )
        for investor in "P" * 60 + "QQQQQQRRS"
    ]
    year_ranges = {"A": (2020, 2025), "B": (2023, 2023), "C": (2025, 2025)}
    prices = [
        (code, random_date(*years), str(rng.randint(1, 50)))
        for code, years in year_ranges.items()
        for _ in range(20)
    ]
    data = FundData(
        spark,
        write_raw_folder(tmp_path, investor_transactions=trades, nav_history=prices),
    )
    statements_df = build_monthly_statements(
        data.trades, data.observations, max_group_rows
    )
    assert_rows_equal(statements_df, stated(data.path, "investor_monthly_statements"))
