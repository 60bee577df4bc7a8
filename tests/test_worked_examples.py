"""Test job output against hand-calculated results on small synthetic datasets."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import accumulate

import pytest

from fundloom.catalog import discover_queries
from tests.helpers import assert_rows_equal, write_raw_folder, collect_rows

MASTER, HISTORY = "fund_master", "nav_history"
DEALS = "investor_transactions"
FIGURES = "scheme_performance"
NON_NUMERIC_RETURN_MESSAGE = "non-numeric return values present"


def jan(day):
    return date(2024, 1, day)


def make_month_end_prices(code, returns):
    prices = accumulate(
        returns, lambda price, monthly_return: price * (1 + monthly_return), initial=100
    )
    dates = [*(f"28-{month}-2023" for month in range(1, 13)), "31-1-2024"]
    return [
        (code, value_date, repr(price))
        for value_date, price in zip(dates, prices, strict=True)
    ]


FEED_RECORDS = [
    {"date": f"0{day}-01-2024", "nav": nav}
    for day, nav in [(1, "12"), (2, "7"), (4, "14.5")]
]
DIRTY_TABLES = {
    MASTER: [
        ("12", "Old", "H", "Debt", None, "Low"),
        (" 012", "Birch", "h", "Debt", "Gilt", "NA"),
        ("12 ", "Alder", "H", "Equity", None, "Low"),
        ("x1", "Cedar", "H"),
        ("x1", "NULL"),
        (" ", "Nameless", "G"),
    ],
    HISTORY: [
        ("12", "01-01-2024", "10", " NA"),
        ("12\t", "2024-01-01", "12.0", "NA"),
        ("12", "3-Jan-2024", "13", ""),
        ("12", "3-Jan-2024", "13", None),
        ("12", "04-01-2024", "14", "7"),
        ("012", "31-02-2024", "1,000", "desk"),
        ("X1", "05-01-2024", "-1", "desk"),
    ],
    DEALS: [
        ("12", "P", "01-01-2024", "S.I.P.", "100", None, None, None, " verified"),
        (" 12", "P", "2024-01-01", "sip", "1e2", None, None, None, "done"),
        ("12.0", "P", "01-01-2024", "switch", "100", None, None, None, "NA"),
        ("12.0", "p", "01-01-2024", "N/A", "100", None, None, None, None),
    ],
    FIGURES: [
        (None, None, *[None] * 6, ratio)
        for ratio in ("1.5%", "3", "3", "101", "high", "NA")
    ],
    "nav_payloads": [
        (
            1,
            "12",
            datetime(2024, 2, 1),
            200,
            json.dumps({"meta": {}, "data": FEED_RECORDS}),
        )
    ],
}
TRADING_TABLES = {
    MASTER: [
        ("A", "a", "H", "Debt"),
        ("B", "b", None, "Debt"),
        ("C", "c", "H", "Debt"),
    ],
    HISTORY: [("A", "01-01-2024", "10"), ("A", "03-01-2024", "20")],
    DEALS: [
        ("A", "P", "05-12-2023", "sip", "10", "0.1", None, "Goa", "pending"),
        ("A", "P", "02-01-2024", "sip", "20", "0.2", None, "Goa", "pending"),
        ("A", "P", "09-03-2024", "sip", "40", "1", None, None, "verified"),
        ("A", "P", "03-01-2024", "sell", "5", "0.3", None, "Goa", "pending"),
        ("Z", "Q", "31-12-2023", "lumpsum", "7", "2", None, "Goa", None),
        ("Z", "Q", "31-12-2023", "sell", "9", "3", None, "Goa", None),
        ("Z", None, "31-12-2023", "switch", "99", "1", None, "Goa", None),
    ],
    FIGURES: [
        (code, day, *[None] * 7, aum)
        for code, day, aum in [
            ("A", "31-01-2024", "50"),
            ("A", "31-01-2024", "30"),
            ("A", "15-01-2024", "999"),
            ("B", "31-01-2024", "10"),
            ("C", "01-01-2024", "5"),
            ("C", "31-01-2024", "0"),
            ("Z", "31-01-2024", "70"),
            ("C", "29-02-2024", "5"),
        ]
    ],
}
MARKET_RETURNS = [0.02, -0.01, 0.04] * 4
PEER_TABLES = {
    MASTER: [(code, code, "H", "Debt") for code in "ABC"],
    HISTORY: [
        *make_month_end_prices("A", MARKET_RETURNS),
        *make_month_end_prices(
            "B", [2 * market_return + 0.001 for market_return in MARKET_RETURNS]
        ),
        *make_month_end_prices("C", [0] * 12),
    ],
}
DELIVERY_TABLES = {
    "delivery_files": [
        (
            1,
            7,
            "investor_transactions.csv",
            "Date,Amount,Type,units,Price\nsoon,1,sip\n\n2-1-2024,5,Sell,-2,3\n",
        ),
        (
            2,
            7,
            "scheme_performance.csv",
            'amfi_code,Expense %,1Y %,Return\n" A ",3,5,5%\n',
        ),
        (3, 7, "Fund Master.csv", "code,code\n"),
        (4, 7, "notes.CSV", "a\n"),
        (5, 8, "scheme_performance.csv", "code,expense\nA,1\n"),
        (6, 8, "investor_transactions.csv", 'date,amount,type\n"2-1-2024,5,sip'),
    ]
}

# Job name -> (raw input tables, filter applied to the result, expected rows after filtering).
EXAMPLES = {
    "profile_fund_master": (
        DIRTY_TABLES,
        "true",
        [
            ("fund_house", "H", 1),
            ("fund_house", "h", 2),
            ("fund_house", "G", 3),
            ("category", "Debt", 1),
            ("category", "Equity", 2),
            ("subcategory", "Gilt", 1),
            ("risk_grade", "Low", 1),
            ("code_length", "2", 4),
            ("code_length", "3", 1),
            ("code_prefix", "12", 2),
            ("code_prefix", "01", 1),
            ("code_prefix", "x1", 2),
            ("distinct_codes", "", 3),
            ("codes_missing_nav", "", 1),
            ("missing_code", "x1", 1),
        ],
    ),
    "codes_missing_nav": (DIRTY_TABLES, "true", [("x1", None)]),
    "profile_shape": (
        DIRTY_TABLES,
        "true",
        [
            (MASTER, 6, 6, 0, 5),
            (HISTORY, 7, 4, 1, 1),
            (DEALS, 4, 9, 0, 5),
            (FIGURES, 6, 10, 1, 10),
        ],
    ),
    "profile_columns": (
        DIRTY_TABLES,
        "dataset = 'nav_history'",
        [
            (HISTORY, 1, "amfi_code", 7, 0, 6, 0),
            (HISTORY, 2, "value_date", 7, 0, 0, 6),
            (HISTORY, 3, "nav", 7, 0, 6, 0),
            (HISTORY, 4, "source_label", 7, 3, 1, 0),
        ],
    ),
    "infer_column_types": (
        DIRTY_TABLES,
        "dataset = 'investor_transactions' AND column_no BETWEEN 3 AND 6",
        [
            (DEALS, 3, "transaction_date", "text"),
            (DEALS, 4, "transaction_type", "text"),
            (DEALS, 5, "amount", "float"),
            (DEALS, 6, "units", "float"),
        ],
    ),
    "preview_rows": (
        DIRTY_TABLES,
        "column_name = 'source_label'",
        [
            (HISTORY, row_no, "source_label", value)
            for row_no, value in enumerate([" NA", None, None, None, "7"], start=1)
        ],
    ),
    "distinct_attribute_values": (
        DIRTY_TABLES,
        "metric != 'fund_house' OR n = 3",
        [
            ("fund_house", "G", 3),
            ("category", "Debt", 1),
            ("category", "Equity", 2),
            ("subcategory", "Gilt", 1),
            ("risk_grade", "Low", 1),
        ],
    ),
    "parse_dates": (
        DIRTY_TABLES,
        "dataset != 'investor_transactions'",
        [
            (HISTORY, "99-99-9999", 4, 3, jan(1), jan(5)),
            (HISTORY, "9999-99-99", 1, 1, jan(1), jan(1)),
            (HISTORY, "9-a-9999", 2, 2, jan(3), jan(3)),
            (FIGURES, None, 6, 0, None, None),
        ],
    ),
    "coerce_numeric": (
        DIRTY_TABLES,
        "role IN ('nav', 'amount', 'aum')",
        [
            (HISTORY, "nav", 6, 1, -1.0, 14.0),
            (DEALS, "amount", 4, 0, 100.0, 100.0),
            (FIGURES, "aum", 0, 0, None, None),
        ],
    ),
    "normalize_codes": (
        DIRTY_TABLES,
        "true",
        [
            (MASTER, " 012", "012", 1),
            (MASTER, "12 ", "12", 1),
            (MASTER, " ", None, 1),
            (HISTORY, "12\t", "12", 1),
            (DEALS, " 12", "12", 1),
        ],
    ),
    "normalize_expense_ratios": (
        DIRTY_TABLES,
        "true",
        [
            ("1.5%", 1.5, "kept", 1),
            ("3", 0.03, "rescaled", 2),
            ("101", None, "out_of_band", 1),
            ("high", None, "unreadable", 1),
            (None, None, "missing", 1),
        ],
    ),
    "orphan_fund_codes": (
        DIRTY_TABLES,
        "true",
        [(HISTORY, "X1", 1, 7), (DEALS, "12.0", 2, 3)],
    ),
    "label_mapping_audit": (
        DIRTY_TABLES,
        "true",
        [
            ("transaction_type", "S.I.P.", "SIP", 1),
            ("transaction_type", "sip", "SIP", 1),
            ("transaction_type", "switch", "UNKNOWN", 1),
            ("transaction_type", None, None, 1),
            ("kyc_status", " verified", "Verified", 1),
            ("kyc_status", "done", "Unknown", 1),
            ("kyc_status", None, "Unknown", 2),
        ],
    ),
    "duplicate_transactions": (
        DIRTY_TABLES,
        "true",
        [("P", "12", jan(1), "SIP", 100.0, 2, 1, 2, 100.0)],
    ),
    "nav_restatements": (DIRTY_TABLES, "true", [("12", jan(1), 2, 10.0, 12.0, 0.2)]),
    "reconcile_feed_with_history": (DIRTY_TABLES, "true", [("12", 1, 1, 1, 1, 0.5)]),
    "latest_nav": (DIRTY_TABLES, "true", [("12", jan(4), 14.0)]),
    "union_nav_series": (
        DIRTY_TABLES,
        "true",
        [
            ("history", "12", jan(1), 12.0),
            ("history", "12", jan(3), 13.0),
            ("history", "12", jan(4), 14.0),
            ("feed", "12", jan(1), 12.0),
            ("feed", "12", jan(2), 7.0),
            ("feed", "12", jan(4), 14.5),
        ],
    ),
    "scan_dataset_folder": (
        DELIVERY_TABLES,
        "true",
        [
            (3, 7, 1, "Fund Master", "master", True, 0, 2),
            (1, 7, 2, DEALS, "transactions", True, 2, 5),
            (2, 7, 3, FIGURES, "performance", True, 1, 4),
            (6, 8, 1, DEALS, "transactions", False, None, None),
            (5, 8, 2, FIGURES, "performance", True, 1, 2),
        ],
    ),
    "infer_file_schemas": (
        DELIVERY_TABLES,
        "file_id IN (1, 3, 6)",
        [
            (1, 1, "Date", "text", 0),
            (1, 2, "Amount", "integer", 0),
            (1, 3, "Type", "text", 0),
            (1, 4, "units", "float", 1),
            (1, 5, "Price", "float", 1),
            (3, 1, "code", "text", 0),
            (3, 2, "code", "text", 0),
        ],
    ),
    "clean_delivered_transactions": (
        DELIVERY_TABLES,
        "true",
        [
            (7, 2, jan(2), 5.0, "REDEMPTION", "Unknown", None, None, None, -2.0, None),
        ],
    ),
    "clean_delivered_performance": (
        DELIVERY_TABLES,
        "true",
        [
            (7, 1, 3, "A", 0.03, NON_NUMERIC_RETURN_MESSAGE, "1Y %", 5.0),
            (7, 1, 4, "A", 0.03, NON_NUMERIC_RETURN_MESSAGE, "Return", None),
            (8, 1, 0, None, 1.0, "ok", None, None),
        ],
    ),
    "house_aum_share": (
        TRADING_TABLES,
        "true",
        [
            (2024, 1, "H", 1, 30.0, 0.75),
            (2024, 1, None, 1, 10.0, 0.25),
            (2024, 2, "H", 1, 5.0, 1.0),
        ],
    ),
    "fund_alpha_beta": (
        PEER_TABLES,
        "true",
        [
            ("A", "Debt", 12, 0.0, 1.0, 1.0),
            ("B", "Debt", 12, 0.001, 2.0, 1.0),
            ("C", "Debt", 12, 0.0, 0.0, None),
        ],
    ),
    "investor_holdings": (
        TRADING_TABLES,
        "true",
        [
            ("P", "A", 70.0, 5.0, 1.0, 20.0, 20.0),
            ("Q", "Z", 7.0, 9.0, -1.0, None, None),
        ],
    ),
    "investor_monthly_statements": (
        TRADING_TABLES,
        "investor_id = 'P' OR invested > 0",
        [
            ("P", date(2023, 12, 31), 1, 1, 0.0, 10.0, 0.0, 0.0, None),
            ("P", jan(31), 0, 0, 0.0, 20.0, 5.0, 0.0, None),
            ("P", date(2024, 2, 29), 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("P", date(2024, 3, 31), 1, 0, 0.0, 40.0, 0.0, 20.0, -20.0),
            ("Q", date(2023, 12, 31), 0, 0, 0.0, 7.0, 9.0, 0.0, 2.0),
        ],
    ),
    "fund_daily_book": (
        TRADING_TABLES,
        "true",
        [
            ("A", jan(1), 10.0, 0.1, 1.0),
            ("A", jan(2), 10.0, 0.3, 3.0),
            ("A", jan(3), 20.0, 0.0, 0.0),
        ],
    ),
    "monthly_net_flows": (
        TRADING_TABLES,
        "true",
        [
            ("A", 2023, 12, 10.0, 0.0, 0.0, 10.0, 10.0, 1),
            ("A", 2024, 1, 20.0, 0.0, 5.0, 15.0, 25.0, 1),
            ("A", 2024, 3, 40.0, 0.0, 0.0, 40.0, 65.0, 1),
            ("Z", 2023, 12, 0.0, 7.0, 9.0, -2.0, -2.0, 1),
        ],
    ),
    "flow_cube": (
        TRADING_TABLES,
        "rolled_up IN (0, 3, 7)",
        [
            (0, "Debt", "Goa", 2023, 1, 10.0, 0.0, 1),
            (0, "Debt", "Goa", 2024, 2, 20.0, 5.0, 1),
            (0, "Debt", None, 2024, 1, 40.0, 0.0, 1),
            (0, None, "Goa", 2023, 3, 7.0, 9.0, 1),
            (3, "Debt", None, None, 4, 70.0, 5.0, 1),
            (3, None, None, None, 3, 7.0, 9.0, 1),
            (7, None, None, None, 7, 77.0, 14.0, 2),
        ],
    ),
    "sip_streaks": (
        TRADING_TABLES,
        "true",
        [
            ("P", "A", date(2023, 12, 1), jan(1), 2, 2, 30.0, True),
            ("P", "A", date(2024, 3, 1), date(2024, 3, 1), 1, 1, 40.0, False),
        ],
    ),
    "investor_cohort_retention": (
        TRADING_TABLES,
        "true",
        [
            (date(2023, 12, 1), 0, 2, 2, 1.0, 17.0),
            (date(2023, 12, 1), 1, 1, 2, 0.5, 20.0),
            (date(2023, 12, 1), 3, 1, 2, 0.5, 40.0),
        ],
    ),
    "kyc_exposure": (
        TRADING_TABLES,
        "true",
        [(None, "Verified", 1, 1, 70.0, 5.0), ("Goa", "Unknown", 1, 0, 7.0, 9.0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by job name."""

    def run_example(name, path):
        tables, filter_expr, _ = EXAMPLES[name]
        return collect_rows(
            discover_queries()[name](spark, write_raw_folder(path, **tables)).where(
                filter_expr
            )
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name][2])
