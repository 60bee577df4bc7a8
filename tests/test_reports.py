"""Test the standard reports against manually calculated results."""

from datetime import date

import pytest

from fundloom.plans.warehouse import queries
from tests.helpers import assert_rows_equal, write_raw_folder


def make_performance_row(code, as_of, return_1y, expense_ratio, aum):
    return code, as_of, "1", "1", "1", return_1y, "1", "1", expense_ratio, aum


def make_transaction_row(transaction_date, transaction_type, amount, state):
    return None, None, transaction_date, transaction_type, amount, None, None, state


INPUT_TABLES = {
    "fund_master": [
        ("A", "Alder", "Old house"),
        ("A", "Alder", "House"),
        ("B", "Birch", "House"),
        ("C", "Cedar"),
    ],
    "nav_history": [
        ("A", "30-01-2024", "11"),
        ("A", "02-02-2024", "13"),
        ("B", "28-02-2024", "20"),
        ("B", "01-03-2024", "22"),
        ("unlisted", "01-03-2024", "1"),
    ],
    "investor_transactions": [
        make_transaction_row("05-01-2020", "SIP", "100", "Goa"),
        make_transaction_row("05-01-2021", "SIP", "75", "Goa"),
        make_transaction_row("05-01-2021", "SIP", "75", "Goa"),
        make_transaction_row("07-02-2022", "sell", "40", "NA"),
        make_transaction_row("08-02-2023", "switch", "500", "goa"),
        make_transaction_row("08-02-2025", "SIP", "10", "goa"),
    ],
    "scheme_performance": [
        make_performance_row("A", "31-01-2024", "10", "1", "999"),
        make_performance_row("A", "2024-01-31", "20", "1", "90"),
        make_performance_row("A", "29-02-2024", "12%", "0.4", "50"),
        make_performance_row("B", "31-01-2024", "15", "2", "90"),
        make_performance_row("C", None, None, "high", "500"),
        make_performance_row(None, "31-01-2024", "15", "3", "500"),
    ],
}

EXPECTED_ROWS = {
    queries.top_funds_by_aum: [("A", 90.0), ("B", 90.0)],
    queries.top_funds_by_latest_aum: [
        ("B", date(2024, 1, 31), 90.0),
        ("A", date(2024, 2, 29), 50.0),
    ],
    queries.monthly_avg_nav: [
        ("A", 2024, 1, 11.0),
        ("A", 2024, 2, 12.0),
        ("B", 2024, 2, 20.0),
        ("B", 2024, 3, 22.0),
    ],
    queries.monthly_nav_volatility: [
        ("A", 2024, 2, 2**0.5),
        ("A", 2024, 1, 0.0),
        ("B", 2024, 2, 0.0),
        ("B", 2024, 3, None),
    ],
    queries.sip_growth_by_year: [
        (2020, 100.0, None),
        (2021, 150.0, 0.5),
        (2022, 0.0, -1.0),
        (2023, 0.0, None),
        (2025, 10.0, None),
    ],
    queries.transactions_by_state: [
        ("goa", 2, 510.0),
        ("Goa", 3, 250.0),
        (None, 1, 40.0),
    ],
    queries.monthly_redemptions: [(2022, 2, 40.0)],
    queries.funds_in_expense_band: [(None, 0.03, 1), ("A", 0.4, 3), ("B", 2.0, 1)],
    queries.top_funds_by_1y_return: [
        (None, 15.0),
        ("A", 15.0),
        ("B", 15.0),
        ("C", None),
    ],
    queries.expense_by_fund_house: [(None, None), ("House", 1.1)],
    queries.performance_anomalies: [("A", 1), ("C", 1)],
}


@pytest.mark.parametrize("report", EXPECTED_ROWS)
def test_report_returns_expected_rows(spark, tmp_path, report):
    assert_rows_equal(
        report(spark, write_raw_folder(tmp_path, **INPUT_TABLES)),
        EXPECTED_ROWS[report],
        ordered=True,
    )
